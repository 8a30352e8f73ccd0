-- uses: refine_lab, logged_searches
WITH tests AS (
    SELECT cart_id, std_concept_id AS concept_id, 'Lab Test' AS picked_as,
           row_number() OVER (ORDER BY search_id, position) AS turn
    FROM refine_lab JOIN logged_searches USING (search_id)
    WHERE cart_id IS NOT NULL
),
panels AS (
    SELECT cart_id, panel.concept_id, 'Panel',
           row_number() OVER (ORDER BY tests.concept_id, lower(concept_code), panel.concept_id)
    FROM tests
    JOIN concept_relationship edge ON concept_id_2 = tests.concept_id
    JOIN concept panel ON panel.concept_id = concept_id_1
    WHERE relationship_id = 'Contained in panel' AND coalesce(edge.invalid_reason, '') = ''
),
firsts AS (
    FROM (FROM tests UNION ALL FROM panels)
    QUALIFY row_number() OVER (PARTITION BY cart_id, concept_id ORDER BY picked_as, turn) = 1
)
SELECT cart_id,
       row_number() OVER (PARTITION BY cart_id ORDER BY picked_as, turn)::INTEGER AS position,
       concept_id AS hierarchy_concept_id, concept_name, vocabulary_id, concept_class_id,
       concept_name AS root_term, 'Measurement' AS domain_id, picked_as
FROM firsts JOIN concept USING (concept_id)
