-- Applies the edits of each cart one after the other.
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY acted_at, action_id) AS turn
    FROM (SELECT DISTINCT * FROM user_actions)
    WHERE cart_id IS NOT NULL AND action IN ('cart_add', 'cart_remove', 'cart_clear')
),
known AS (
    SELECT action_id, list(concept_id ORDER BY place) AS ids
    FROM (
        SELECT action_id, unnest(concept_ids) AS concept_id,
               generate_subscripts(concept_ids, 1) AS place
        FROM edits
    ) JOIN concept USING (concept_id)
    GROUP BY action_id
),
steps AS MATERIALIZED (
    SELECT cart_id, turn, action, acted_at, coalesce(ids, []) AS ids
    FROM edits LEFT JOIN known USING (action_id)
),
states(cart_id, turn, items, acted_at) AS (
    SELECT DISTINCT cart_id, 0::BIGINT, []::BIGINT[], NULL::TIMESTAMP FROM steps
    UNION ALL
    SELECT s.cart_id, s.turn,
           CASE action
               WHEN 'cart_add'
               THEN items || list_filter(ids, lambda id: NOT list_contains(items, id))
               WHEN 'cart_remove' THEN list_filter(items, lambda id: NOT list_contains(ids, id))
               ELSE []
           END,
           s.acted_at
    FROM states JOIN steps s ON s.cart_id = states.cart_id AND s.turn = states.turn + 1
)
SELECT cart_id, items AS concept_ids, turn AS edits, acted_at AS last_edit_at
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY cart_id)
