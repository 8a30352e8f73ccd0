SELECT set_id AS id, lower(r.user_id) AS user_id, code_set_name AS name,
       list_filter(concept_ids, lambda entry: entry IS NOT NULL) AS hierarchy_concept_ids,
       requested_at AS created_at,
       row_number() OVER (
           PARTITION BY lower(r.user_id) ORDER BY requested_at DESC, set_id DESC
       )::INTEGER AS position
FROM build_requests r
WHERE code_set_name <> '' AND list_count(concept_ids) > 0 AND NOT EXISTS (
    FROM user_actions a
    WHERE action = 'delete_set' AND a.set_id = r.set_id AND lower(a.user_id) = lower(r.user_id)
)
