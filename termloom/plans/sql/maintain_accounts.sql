-- uses: upsert_profiles, delete_code_sets
WITH sets AS (
    SELECT lower(user_id) AS owner, count(*) AS saved_sets, max(created_at) AS last_saved_at
    FROM delete_code_sets
    GROUP BY ALL
),
searches AS (
    SELECT lower(user_id) AS searcher, count(DISTINCT search_id) AS searches,
           max(searched_at) AS last_searched_at
    FROM search_log
    WHERE kind = 'concept' AND length(search_term) BETWEEN 1 AND 500
      AND coalesce(length(domain_type), 0) <= 50
    GROUP BY ALL
)
SELECT user_id, email, is_approved, coalesce(saved_sets, 0) AS saved_sets,
       coalesce(searches, 0) AS searches, last_saved_at, last_searched_at
FROM upsert_profiles
LEFT JOIN sets ON owner = lower(user_id)
LEFT JOIN searches ON searcher = lower(user_id)
WHERE lower(user_id) NOT IN (SELECT lower(user_id) FROM user_actions WHERE action = 'delete_user')
