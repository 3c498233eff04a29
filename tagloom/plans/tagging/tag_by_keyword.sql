-- uses: actions, group_dict_load
WITH spaced AS (
    SELECT text, translate(regexp_replace(' ' || text || ' ', '[\x00-\x20]+', ' ', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS words
    FROM (SELECT title AS text FROM actions UNION SELECT match_key FROM group_dict_load)
), phrases AS (
    SELECT words AS phrase, split_part(words, ' ', 2) AS word, group_id
    FROM group_dict_load JOIN spaced ON text = match_key WHERE words <> ' '
), titles AS (
    SELECT text AS title, words, unnest(list_distinct(string_split(words, ' '))) AS word
    FROM spaced WHERE text IN (SELECT title FROM actions)
), matches AS (
    SELECT DISTINCT title, group_id FROM titles JOIN phrases USING (word) WHERE contains(words, phrase)
)
SELECT uid, group_id, count(*) AS weight FROM actions JOIN matches USING (title) GROUP BY ALL
