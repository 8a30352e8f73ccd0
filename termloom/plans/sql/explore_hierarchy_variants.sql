-- uses: anchor_relatives
WITH kept AS (
    SELECT 'v1' AS variant, * FROM anchor_relatives
    WHERE if(upward, listed, anchor_listed)
      AND (NOT drug_anchor OR rxnorm OR (atc AND concept_class_id IN ('ATC 4th', 'ATC 5th')))
    UNION ALL
    SELECT 'v2', * FROM anchor_relatives
    WHERE listed AND (NOT drug_anchor OR rxnorm OR (atc AND upward))
),
shown AS (
    SELECT variant, anchor_id, steps_away, concept_name, hierarchy_concept_id, vocabulary_id,
           concept_class_id, root_term
    FROM kept
)
FROM shown
UNION ALL
SELECT DISTINCT * REPLACE ('v2_distinct' AS variant) FROM shown WHERE shown.variant = 'v2'
