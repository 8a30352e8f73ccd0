-- The best hit of each search stands in for a request whose hierarchy is explored.
-- uses: search_concepts, domain_vocabularies
WITH opened AS (
    SELECT DISTINCT search_id, cart_id, std_concept_id AS anchor_id, domain_id
    FROM search_concepts
    JOIN search_log USING (search_id)
    JOIN domain_vocabularies ON lower(domain_id) = lower(domain_type)
    WHERE position = 1 AND cart_id IS NOT NULL
),
shown AS (
    WITH build_requests AS (
        SELECT search_id AS set_id, [anchor_id] AS concept_ids, '' AS build_type, '' AS combo_filter
        FROM opened
    )
    FROM (
        -- anew: explore_hierarchy
    )
),
added AS (
    SELECT cart_id, unnest(concept_ids) AS hierarchy_concept_id
    FROM user_actions WHERE action = 'cart_add'
),
firsts AS (
    FROM opened JOIN shown USING (anchor_id) SEMI JOIN added USING (cart_id, hierarchy_concept_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cart_id, hierarchy_concept_id ORDER BY search_id, steps_away DESC
    )
)
SELECT cart_id,
       row_number() OVER (
           PARTITION BY cart_id ORDER BY search_id, steps_away DESC, hierarchy_concept_id
       )::INTEGER AS position,
       hierarchy_concept_id, concept_name, vocabulary_id, concept_class_id, root_term, domain_id,
       search_id, anchor_id, steps_away
FROM firsts
