-- uses: refine_code_sets
SELECT set_id, record_id, person_id, vocabulary_id, code, service_date
FROM coded_records
JOIN (SELECT DISTINCT set_id, child_vocabulary_id, child_code FROM refine_code_sets)
    ON child_vocabulary_id = vocabulary_id AND child_code = code
