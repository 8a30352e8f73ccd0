-- uses: mapping_edges
WITH counted AS (
    SELECT source_id, target_id, concept_class_id = 'Multiple Ingredients' AS declared,
           (SELECT count(*)
            FROM concept_ancestor JOIN concept above ON above.concept_id = ancestor_concept_id
            WHERE descendant_concept_id = target_id AND above.concept_class_id = 'Ingredient') AS n
    FROM mapping_edges JOIN concept ON concept_id = source_id
)
SELECT source_id AS source_concept_id, target_id AS target_concept_id, n AS ingredient_count,
       if(declared OR n > 1, 'COMBINATION', 'SINGLE') AS combinationyesno
FROM counted
WHERE declared OR n > 0
