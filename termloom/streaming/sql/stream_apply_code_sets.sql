-- uses: refine_code_sets
SELECT set_id, date_trunc('month', service_date)::DATE AS month, count(*) AS records
FROM (SELECT DISTINCT * FROM coded_records)
JOIN (SELECT DISTINCT set_id, child_vocabulary_id, child_code FROM refine_code_sets)
    ON child_vocabulary_id = vocabulary_id AND child_code = code
WHERE service_date IS NOT NULL
GROUP BY ALL
