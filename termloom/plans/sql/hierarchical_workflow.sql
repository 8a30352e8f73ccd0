-- uses: search_concepts
WITH reached AS MATERIALIZED (
    SELECT search_id, concept_id AS root_concept_id, search_result AS root_term,
           concept_name AS root_concept_name, domain_id, source_id
    FROM search_concepts
    JOIN concept ON concept_id = std_concept_id
    JOIN concept_ancestor ON ancestor_concept_id = concept_id
    JOIN mapping_edges ON target_id = descendant_concept_id
    WHERE position = 1
)
SELECT DISTINCT search_id, root_concept_id, root_term, root_concept_name,
       concept_id AS child_concept_id, vocabulary_id AS child_vocabulary_id,
       concept_code AS child_code, concept_name AS child_name
FROM reached JOIN scoped_concepts child ON concept_id = source_id
WHERE buildable AND child.domain_id = reached.domain_id
