-- uses: save_code_sets, save_umls_sets, saved_set_members
WITH store AS (
    SELECT *, 'stored' AS origin, (SELECT count(*) FROM saved_set_members m WHERE m.id = s.id) AS members
    FROM saved_code_sets s
    UNION ALL BY NAME
    SELECT *, 'build' AS origin, total_concepts AS members FROM save_code_sets
    UNION ALL BY NAME
    SELECT *, 'umls' AS origin, total_concepts AS members, TIMESTAMP '2026-01-01' AS created_at,
           row_number() OVER (ORDER BY search_id) + greatest(
               0, (SELECT max(id) FROM saved_code_sets), (SELECT max(set_id) FROM build_requests)
           ) AS id
    FROM save_umls_sets
)
SELECT id, origin, search_id, lower(user_id) AS user_id,
       row_number() OVER (
           PARTITION BY lower(user_id) ORDER BY created_at DESC NULLS LAST, id DESC
       )::INTEGER AS position,
       code_set_name, source_type, source_metadata, total_concepts, members, created_at
FROM store s
WHERE NOT EXISTS (
    FROM user_actions a
    WHERE action = 'delete_set' AND set_id = id AND lower(a.user_id) = lower(s.user_id)
)
