-- uses: anchor_relatives
SELECT anchor_id,
       row_number() OVER (
           PARTITION BY anchor_id ORDER BY steps_away DESC, hierarchy_concept_id
       )::INTEGER AS position,
       * EXCLUDE (anchor_id)
FROM (
    SELECT DISTINCT anchor_id, steps_away, concept_name, hierarchy_concept_id, concept_code,
                    vocabulary_id, concept_class_id, root_term
    FROM anchor_relatives
    WHERE listed AND (NOT drug_anchor OR atc OR rxnorm)
)
