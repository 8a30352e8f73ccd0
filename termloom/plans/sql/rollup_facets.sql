-- uses: search_lab_tests, lab_rollup_labels
SELECT term, axis, label, list_sort(list(DISTINCT raw_value)) AS raw_values, count(*) AS n
FROM (
    SELECT term, unnest(['scale', 'system', 'time']) AS axis,
           unnest([scale_label, system_category, time_bucket]) AS label,
           unnest([t.scale, t.system, t.time]) AS raw_value
    FROM search_lab_tests t JOIN lab_rollup_labels USING (std_concept_id)
)
WHERE label IS NOT NULL
GROUP BY ALL
