-- uses: search_concepts, final_carts
WITH counted AS (
    SELECT search_id, workflow, cart_id, count(position) AS results,
           count(*) FILTER (list_contains(
               concept_ids, if(workflow = 'direct', searched_concept_id, std_concept_id)
           )) AS in_cart
    FROM (
        SELECT search_id, cart_id, unnest(['direct', 'hierarchical']) AS workflow
        FROM logged_searches
        WHERE kind = 'concept' AND cart_id IS NOT NULL
    )
    LEFT JOIN search_concepts USING (search_id)
    LEFT JOIN final_carts USING (cart_id)
    GROUP BY ALL
)
SELECT *, in_cart > 0 AS any_in_cart, results > 0 AND in_cart = results AS all_in_cart FROM counted
