FROM (
    SELECT 'user_profiles' AS table_name, user_id AS row_key, lower(user_id) AS user_id
    FROM user_profiles
    UNION
    SELECT 'saved_code_sets', id::VARCHAR, lower(user_id) FROM saved_code_sets
    UNION
    SELECT 'search_log', search_id::VARCHAR, lower(user_id) FROM search_log
)
WHERE user_id NOT IN (
    SELECT lower(user_id) FROM user_actions WHERE action = 'delete_user'
    INTERSECT
    SELECT lower(user_id) FROM user_profiles
)
