-- Every path from a requested root to a code that the request's combination filter allows.
-- uses: request_entries, scoped_concepts, mapping_edges, combination_flags
WITH reached AS MATERIALIZED (
    SELECT set_id, place, combo, concept_id AS root_concept_id, concept_name AS root_concept_name,
           domain_id, min_levels_of_separation AS steps, descendant_concept_id, source_id
    FROM request_entries
    JOIN concept USING (concept_id)
    JOIN concept_ancestor ON ancestor_concept_id = concept_id
    JOIN mapping_edges ON target_id = descendant_concept_id
    WHERE hierarchical
)
SELECT reached.*, vocabulary_id AS child_vocabulary_id, concept_code AS child_code,
       concept_name AS child_name, concept_id AS child_concept_id, concept_class_id,
       combinationyesno
FROM reached
JOIN scoped_concepts child ON concept_id = source_id AND child.domain_id = reached.domain_id
LEFT JOIN combination_flags
    ON source_concept_id = source_id AND target_concept_id = descendant_concept_id
WHERE buildable AND (reached.domain_id <> 'Drug' OR combo IN ('ALL', combinationyesno))
