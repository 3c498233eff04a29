WITH counting AS (
    SELECT zuid, coalesce(array_to_string(tags, ','), '') AS tags, updtime, credit, is_change
    FROM (
        SELECT zuid, tags, updtime, credit, false AS is_change
        FROM app_tags_whole WHERE day_id = '2024-03-10'
        UNION ALL
        SELECT zuid, tags, day_id::DATE, NULL, true FROM app_tags_incr WHERE day_id > '2024-03-10'
    ) AS reported
    WHERE length(zuid) = 32 AND len(reported.tags) > 0
)
SELECT zuid, tags, updtime, max(credit) OVER device AS credit,
    CASE WHEN bool_and(is_change) OVER device THEN 'inserted' WHEN is_change THEN 'updated'
        ELSE 'kept' END AS outcome
FROM counting
WINDOW device AS (PARTITION BY zuid)
QUALIFY row_number() OVER (device ORDER BY updtime DESC NULLS LAST, is_change DESC, tags DESC) = 1
