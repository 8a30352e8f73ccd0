SELECT concept_id_1 AS source_id, concept_id_2 AS target_id
FROM concept_relationship
WHERE relationship_id = 'Maps to'
