-- uses: built_code_sets
SELECT set_id, facet, value, count(*) AS n,
       row_number() OVER (PARTITION BY set_id, facet ORDER BY value)::INTEGER AS position
FROM (
    SELECT set_id, 'vocabulary' AS facet, child_vocabulary_id AS value FROM built_code_sets
    UNION ALL
    SELECT set_id, 'concept_class', concept_class_id FROM built_code_sets
)
GROUP BY set_id, facet, value
