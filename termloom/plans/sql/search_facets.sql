-- uses: search_concepts
SELECT search_id, facet, value, count(*) AS n,
       row_number() OVER (PARTITION BY search_id, facet ORDER BY value)::INTEGER AS position
FROM (
    SELECT search_id, 'vocabulary' AS facet, searched_vocabulary AS value FROM search_concepts
    UNION ALL
    SELECT search_id, 'concept_class', searched_concept_class_id FROM search_concepts
)
GROUP BY search_id, facet, value
