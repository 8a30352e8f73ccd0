WITH RECURSIVE nodes AS (SELECT concept_id FROM concept WHERE standard_concept IS NOT NULL),
edges AS (
    SELECT concept_id_1 AS child, concept_id_2 AS parent
    FROM concept_relationship
    WHERE relationship_id = 'Is a' AND coalesce(invalid_reason, '') = ''
      AND concept_id_1 IN (FROM nodes) AND concept_id_2 IN (FROM nodes)
),
reached(above, below, steps) USING KEY (above, below) AS (
    SELECT concept_id, concept_id, 0 FROM nodes
    UNION ALL
    SELECT DISTINCT parent, r.below, r.steps + 1
    FROM reached r JOIN edges ON child = r.above
    WHERE NOT EXISTS (FROM recurring.reached s WHERE s.above = parent AND s.below = r.below)
)
SELECT coalesce(a.ancestor_concept_id, above) AS ancestor_concept_id,
       coalesce(a.descendant_concept_id, below) AS descendant_concept_id,
       min_levels_of_separation AS stored_levels, steps AS derived_levels,
       CASE WHEN min_levels_of_separation IS NULL THEN 'missing'
            WHEN steps IS NULL THEN 'unsupported'
            ELSE 'wrong_distance' END AS problem
FROM concept_ancestor a
FULL JOIN reached ON above = a.ancestor_concept_id AND below = a.descendant_concept_id
WHERE min_levels_of_separation IS DISTINCT FROM steps
