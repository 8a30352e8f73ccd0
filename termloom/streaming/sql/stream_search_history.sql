-- uses: append_search_history
SELECT searched_at::DATE AS day, coalesce(lower(domain_type), 'none') AS domain,
       count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (id IN (SELECT search_id FROM search_log WHERE result_count = 0))
           AS zero_results
FROM append_search_history
WHERE searched_at IS NOT NULL
GROUP BY 1, 2
