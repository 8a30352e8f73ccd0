-- uses: search_lab_tests
SELECT term, facet, value, count(*) AS n,
       row_number() OVER (PARTITION BY term, facet ORDER BY value)::INTEGER AS position
FROM (
    SELECT term, 'vocabulary' AS facet, vocabulary_id AS value FROM search_lab_tests
    UNION ALL
    SELECT term, 'concept_class', searched_concept_class_id FROM search_lab_tests
)
GROUP BY term, facet, value
