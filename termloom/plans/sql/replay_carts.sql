-- uses: final_carts
SELECT cart_id, position, concept_id AS hierarchy_concept_id, concept_name, vocabulary_id,
       concept_class_id, concept_name AS root_term, domain_id
FROM (
    SELECT cart_id, unnest(concept_ids) AS concept_id,
           generate_subscripts(concept_ids, 1)::INTEGER AS position
    FROM final_carts
) JOIN concept USING (concept_id)
