-- uses: request_entries
SELECT set_id,
       row_number() OVER (
           PARTITION BY set_id ORDER BY lower(vocabulary_id), lower(concept_code), concept_id
       )::INTEGER AS position,
       concept_name AS root_concept_name, vocabulary_id AS child_vocabulary_id,
       concept_code AS child_code, concept_name AS child_name, concept_id AS child_concept_id,
       concept_class_id, NULL::VARCHAR AS combinationyesno, NULL::VARCHAR AS dose_form,
       NULL::VARCHAR AS dfg_name, NULL::VARCHAR AS concept_attribute, NULL::VARCHAR AS value
FROM (SELECT DISTINCT set_id, concept_id FROM request_entries WHERE NOT hierarchical)
JOIN concept USING (concept_id)
