SELECT id, user_id, code_set_name, total_concepts, source_type, created_at
FROM saved_code_sets s
WHERE NOT EXISTS (
    FROM user_actions a
    WHERE action = 'delete_set' AND set_id = id AND lower(a.user_id) = lower(s.user_id)
)
