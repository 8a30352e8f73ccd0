SELECT concept_id_1 AS panel_id, concept_id_2 AS member_id
FROM concept_relationship
WHERE relationship_id = 'Contained in panel' AND coalesce(invalid_reason, '') = ''
