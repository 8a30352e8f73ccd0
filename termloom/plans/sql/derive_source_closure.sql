WITH RECURSIVE edges AS (
    SELECT concept_id_1 AS child, concept_id_2 AS parent
    FROM concept_relationship
    WHERE relationship_id = 'Is a' AND coalesce(invalid_reason, '') = ''
      AND concept_id_1 IN (SELECT concept_id FROM concept WHERE standard_concept IS NULL)
      AND concept_id_2 IN (SELECT concept_id FROM concept WHERE standard_concept IS NULL)
),
reached(above, below, steps) USING KEY (above, below) AS (
    SELECT DISTINCT node, node, 0 FROM (SELECT unnest([child, parent]) AS node FROM edges)
    UNION ALL
    SELECT DISTINCT parent, r.below, r.steps + 1
    FROM reached r JOIN edges ON child = r.above
    WHERE NOT EXISTS (FROM recurring.reached s WHERE s.above = parent AND s.below = r.below)
)
SELECT above AS ancestor_concept_id, below AS descendant_concept_id,
       steps AS min_levels_of_separation
FROM reached
