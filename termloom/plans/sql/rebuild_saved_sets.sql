-- uses: recover_roots, scoped_concepts, mapping_edges
WITH reached AS MATERIALIZED (
    SELECT id, concept.domain_id, source_id AS concept_id
    FROM recover_roots
    JOIN concept ON concept_id = hierarchy_concept_id
    JOIN concept_ancestor ON ancestor_concept_id = hierarchy_concept_id
    JOIN mapping_edges ON target_id = descendant_concept_id
),
rebuilt AS (
    SELECT DISTINCT id, concept_id, true AS is_rebuilt
    FROM reached JOIN scoped_concepts USING (concept_id, domain_id)
    WHERE buildable
),
saved AS (
    SELECT DISTINCT id, concept_id, true AS is_saved
    FROM saved_set_members SEMI JOIN recover_roots USING (id)
    WHERE concept_id IS NOT NULL
)
SELECT id, concept_id,
       CASE WHEN is_rebuilt AND is_saved THEN 'kept' WHEN is_rebuilt THEN 'added' ELSE 'dropped' END
           AS change,
       vocabulary_id, concept_code
FROM (FROM rebuilt FULL JOIN saved USING (id, concept_id)) LEFT JOIN concept USING (concept_id)
