SELECT lower(s.user_id) AS user_id,
       row_number() OVER (
           PARTITION BY lower(s.user_id) ORDER BY created_at DESC NULLS LAST, id DESC
       )::INTEGER AS position,
       s.* EXCLUDE (user_id, concepts)
FROM saved_code_sets s
