-- uses: request_entries, panel_edges
WITH tests AS (
    SELECT set_id, concept_id AS test_id
    FROM request_entries JOIN concept USING (concept_id)
    WHERE build_type = 'labtest'
),
panels AS (
    SELECT set_id, 'Panel' AS lab_test_type, test_id, panel_id
    FROM tests JOIN panel_edges ON member_id = test_id JOIN concept ON concept_id = panel_id
),
listed AS (
    FROM panels
    UNION ALL
    SELECT set_id, 'Lab Test', test_id, test_id FROM tests SEMI JOIN panels USING (set_id)
)
SELECT set_id,
       row_number() OVER (
           PARTITION BY set_id ORDER BY test_id, lab_test_type, lower(concept_code), panel_id
       )::INTEGER AS position,
       lab_test_type, test_id AS std_concept_id, panel_id AS panel_concept_id,
       concept_name AS search_result, concept_code AS searched_code,
       concept_class_id AS searched_concept_class_id, vocabulary_id, NULL::VARCHAR AS property,
       NULL::VARCHAR AS scale, NULL::VARCHAR AS system, NULL::VARCHAR AS time
FROM listed JOIN concept ON concept_id = panel_id
