WITH items AS (
    SELECT uid, string_split(rtrim(item, chr(3)), chr(3)) AS part
    FROM (
        SELECT coalesce(uid, '') AS uid, unnest(string_split(tags, chr(2))) AS item
        FROM tag_lists WHERE tags <> ''
    )
), weighed AS (
    SELECT uid, part[1] AS rule_id, part[2] AS sid,
        TRY_CAST(trunc(TRY_CAST(part[3] AS DOUBLE)) AS INTEGER) AS weight
    FROM items
    WHERE regexp_full_match(part[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
), summed AS (
    SELECT uid, rule_id, sum(weight)::BIGINT AS weight, list(DISTINCT sid ORDER BY sid) AS advs
    FROM weighed WHERE weight IS NOT NULL GROUP BY uid, rule_id
), listed AS (
    SELECT uid, string_agg(rule_id, chr(3) ORDER BY rule_id) AS ids,
        list({'w': weight, 'id': rule_id, 'advs': advs} ORDER BY rule_id) AS entries
    FROM summed GROUP BY uid
)
SELECT uid, coalesce(ids, '') AS ids, to_json({'tax': coalesce(entries, [])})::VARCHAR AS tax
FROM (SELECT DISTINCT uid FROM items) LEFT JOIN listed USING (uid)
