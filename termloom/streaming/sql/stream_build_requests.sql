-- uses: built_code_sets
SELECT set_id, position, root_concept_name, child_vocabulary_id, child_code, child_name,
       child_concept_id
FROM built_code_sets
