-- uses: records_under_concepts
SELECT concept_id, count(*) FILTER (own) AS own_records, count(*) AS total_records
FROM records_under_concepts
GROUP BY concept_id
