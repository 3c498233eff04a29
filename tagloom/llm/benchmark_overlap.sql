-- A word is hit if it lies in 13 consecutive words of an item, or in all words of a shorter one.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 13) AS width, unnest([
        array_to_string(words[start + 1 : start + 13], ' ')
        FOR start IN range(greatest(len(words) - 12, 1))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), onward AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (
        SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM worded WHERE NOT is_item
    )
), runs AS (
    SELECT doc_id, start, array_to_string(words[:width], ' ') AS phrase
    FROM onward, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item, start + unnest(range(width)) AS place FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM worded WHERE NOT is_item)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
