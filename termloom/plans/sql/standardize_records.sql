-- uses: code_meanings
SELECT record_id, person_id, vocabulary_id, code, service_date, std_concept_id, standard_vocabulary,
       standard_code, standard_domain
FROM coded_records LEFT JOIN code_meanings USING (vocabulary_id, code)
