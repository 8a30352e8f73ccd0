-- A first checkout. Each cart stands in for a build request, and ids follow all that are in use.
-- uses: final_carts
WITH filled AS (
    SELECT cart_id, concept_ids, unnest(arg_max(
               {'user_id': lower(user_id), 'requested_at': acted_at}, (acted_at, action_id)))
    FROM (SELECT cart_id, concept_ids FROM final_carts WHERE len(concept_ids) > 0)
    JOIN (SELECT * EXCLUDE (concept_ids) FROM user_actions) USING (cart_id)
    WHERE action IN ('cart_add', 'cart_remove', 'cart_clear')
    GROUP BY cart_id, concept_ids
),
advised AS (
    SELECT cart_id, arg_min(domain_id, place) AS domain_id,
           if(bool_or(domain_id IN ('Procedure', 'Measurement', 'Observation', 'Device'))
              AND NOT bool_or(domain_id IN ('Condition', 'Drug')), 'direct', 'hierarchical')
               AS build_type
    FROM (
        SELECT cart_id, unnest(concept_ids) AS concept_id,
               generate_subscripts(concept_ids, 1) AS place
        FROM filled
    ) JOIN concept USING (concept_id)
    GROUP BY cart_id
),
packed AS (
    WITH build_requests AS (
        SELECT cart_id AS set_id, concept_ids, build_type, 'ALL' AS combo_filter
        FROM filled JOIN advised USING (cart_id)
    )
    SELECT cart_id, count(*)::INTEGER AS members,
           to_json(list({
               'hierarchy_concept_id': child_concept_id, 'concept_name': child_name,
               'vocabulary_id': child_vocabulary_id, 'concept_class_id': concept_class_id,
               'root_term': root_concept_name, 'domain_id': domain_id
           } ORDER BY position))::VARCHAR AS listed
    FROM (
        -- anew: built_code_sets
    ) JOIN advised ON cart_id = set_id
    GROUP BY cart_id
),
judged AS (
    SELECT *, CASE WHEN members IS NULL THEN 'empty'
                   WHEN user_id IN (SELECT lower(p.user_id) FROM user_profiles p) THEN 'saved'
                   ELSE 'no_profile' END AS status
    FROM filled JOIN advised USING (cart_id) LEFT JOIN packed USING (cart_id)
)
SELECT cart_id, user_id, requested_at, build_type, status,
       if(status = 'saved', row_number() OVER (PARTITION BY status ORDER BY cart_id), NULL)
           + greatest(0, (SELECT max(s.id) FROM saved_code_sets s),
                      (SELECT max(set_id) FROM build_requests)) AS id,
       coalesce(members, 0) AS total_concepts, if(status = 'saved', listed, NULL) AS concepts
FROM judged
