-- uses: filtered_code_sets
SELECT set_id, child_vocabulary_id, count(*) AS total,
       count(*) FILTER (NOT is_excluded) AS included, count(*) FILTER (is_excluded) AS excluded
FROM filtered_code_sets
GROUP BY ALL
