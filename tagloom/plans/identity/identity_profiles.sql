-- uses: identity_clusters, profile_entries, tag_actions
SELECT coalesce(cluster_uid, uid) AS cluster_uid, rule_id, sum(weight)::BIGINT AS weight,
    list_sort(list_distinct(flatten(list(advs)))) AS advs, count(DISTINCT uid) AS cookies
FROM (
    SELECT uid, rule_id, weight, advs FROM profile_entries
    UNION ALL SELECT uid, rule_id, 1, [sid] FROM tag_actions
)
LEFT JOIN identity_clusters USING (uid)
WHERE uid <> '' GROUP BY ALL
