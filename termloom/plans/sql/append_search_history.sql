SELECT DISTINCT search_id AS id, lower(s.user_id) AS user_id, search_term,
       nullif(domain_type, '') AS domain_type, nullif(result_count, 0) AS result_count, searched_at
FROM search_log s
WHERE kind = 'concept' AND length(search_term) BETWEEN 1 AND 500
  AND coalesce(length(s.domain_type), 0) <= 50
  AND lower(s.user_id) IN (SELECT lower(user_id) FROM user_profiles)
