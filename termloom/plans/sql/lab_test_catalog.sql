-- uses: panel_edges
WITH valued AS (
    SELECT concept_id_1 AS concept_id, relationship_id AS axis, concept_name AS value
    FROM concept_relationship
    LEFT JOIN (FROM concept WHERE coalesce(invalid_reason, '') = '') target
        ON target.concept_id = concept_id_2
),
attributes AS (
    SELECT concept_id,
           string_agg(a.value, ', ' ORDER BY a.value) AS property,
           string_agg(b.value, ', ' ORDER BY b.value) AS scale,
           string_agg(c.value, ', ' ORDER BY c.value) AS system,
           string_agg(d.value, ', ' ORDER BY d.value) AS time
    FROM concept
    LEFT JOIN (FROM valued WHERE axis = 'Has property') a USING (concept_id)
    LEFT JOIN (FROM valued WHERE axis = 'Has scale type') b USING (concept_id)
    LEFT JOIN (FROM valued WHERE axis = 'Has system') c USING (concept_id)
    LEFT JOIN (FROM valued WHERE axis = 'Has time aspect') d USING (concept_id)
    GROUP BY concept_id
)
SELECT 'Lab Test' AS lab_test_type, concept_id AS std_concept_id, concept_name AS search_result,
       concept_code AS searched_code, concept_class_id AS searched_concept_class_id, vocabulary_id,
       attributes.* EXCLUDE (concept_id),
       (SELECT count(*) FROM panel_edges WHERE member_id = concept_id) AS panel_count
FROM concept JOIN attributes USING (concept_id)
WHERE domain_id = 'Measurement'
  AND (vocabulary_id IN ('CPT4', 'SNOMED')
       OR (vocabulary_id, concept_class_id) IN (('LOINC', 'Lab Test'), ('HCPCS', 'HCPCS')))
