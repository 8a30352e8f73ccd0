-- uses: records_under_concepts
SELECT concept_id, count(DISTINCT person_id) AS persons
FROM records_under_concepts
WHERE person_id IS NOT NULL
GROUP BY concept_id
