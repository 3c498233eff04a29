-- uses: load_records
SELECT concat_ws('_', 'export', channel, mode) AS export_name, store_key, count(*) AS records,
    count(DISTINCT store_value) AS distinct_values,
    min(ttl_seconds) AS min_ttl, max(ttl_seconds) AS max_ttl
FROM load_records WHERE day_id = '2024-03-10'
GROUP BY channel, mode, store_key HAVING count(*) > 1
