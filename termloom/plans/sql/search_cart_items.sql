-- uses: refine_search
SELECT search_id, position, std_concept_id AS hierarchy_concept_id, standard_name AS concept_name,
       standard_vocabulary AS vocabulary_id, r.concept_class_id, search_result AS root_term,
       domain_id
FROM (
    FROM refine_search
    UNION ALL
    FROM search_concepts SEMI JOIN (FROM logged_searches WHERE filters IS NULL) USING (search_id)
) r
JOIN concept ON concept_id = searched_concept_id
