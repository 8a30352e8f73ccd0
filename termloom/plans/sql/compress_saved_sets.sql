-- uses: saved_set_members, mapping_edges, scoped_concepts
WITH expansions AS (
    SELECT root.concept_id, root.domain_id, list(DISTINCT source_id) AS children
    FROM concept root
    JOIN concept_ancestor ON ancestor_concept_id = root.concept_id
    JOIN mapping_edges ON target_id = descendant_concept_id
    JOIN scoped_concepts child ON child.concept_id = source_id
    WHERE buildable AND child.domain_id = root.domain_id
    GROUP BY ALL
),
held AS (SELECT DISTINCT id, concept_id FROM saved_set_members WHERE concept_id IS NOT NULL),
fitting AS MATERIALIZED (
    FROM (SELECT id, list(concept_id) AS members FROM held GROUP BY id)
    JOIN expansions ON list_has_all(members, children)
),
roots AS (
    FROM fitting low
    WHERE NOT EXISTS (
        FROM fitting high JOIN concept_ancestor ON ancestor_concept_id = high.concept_id
        WHERE high.id = low.id AND high.domain_id = low.domain_id
          AND descendant_concept_id = low.concept_id AND high.concept_id <> low.concept_id
    )
)
SELECT id, kind, concept_id, concept_name, codes
FROM (
    SELECT id, 'root' AS kind, concept_id, len(children) AS codes FROM roots
    UNION ALL
    SELECT id, 'single', concept_id, 1 FROM (FROM held EXCEPT SELECT id, unnest(children) FROM roots)
) LEFT JOIN concept USING (concept_id)
