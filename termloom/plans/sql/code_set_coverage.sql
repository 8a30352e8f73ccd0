-- uses: saved_set_codes
SELECT id, count(DISTINCT (c.vocabulary_id, c.code)) FILTER (c.code IS NOT NULL) AS codes,
       count(DISTINCT (c.vocabulary_id, c.code)) FILTER (record_id IS NOT NULL) AS used_codes,
       count(record_id) AS records, count(DISTINCT person_id) AS persons
FROM (SELECT id FROM saved_code_sets WHERE source_type = 'OMOP')
LEFT JOIN saved_set_codes c USING (id)
LEFT JOIN coded_records r ON r.vocabulary_id = c.vocabulary_id AND r.code = c.code
GROUP BY id
