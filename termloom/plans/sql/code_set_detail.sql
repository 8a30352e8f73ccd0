-- uses: saved_set_members
WITH answers AS (
    SELECT DISTINCT action_id, set_id,
           CASE WHEN set_id IS NULL THEN 'bad_request'
                WHEN id IS NULL THEN 'not_found'
                WHEN lower(s.user_id) <> lower(a.user_id) THEN 'forbidden'
                WHEN id NOT IN (SELECT id FROM saved_set_members) THEN 'no_members'
                ELSE 'ok' END AS status
    FROM user_actions a LEFT JOIN saved_code_sets s ON id = set_id
    WHERE action = 'open_set'
)
SELECT answers.*, code_set_name, s.source_type, coalesce(position, 0) AS position, concept_id, code,
       name, vocabulary
FROM answers
LEFT JOIN saved_code_sets s ON s.id = if(status = 'ok', set_id, NULL)
LEFT JOIN saved_set_members m ON m.id = s.id
