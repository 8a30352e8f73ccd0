-- uses: append_search_history
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY searched_at DESC NULLS LAST, id DESC
       )::INTEGER AS position,
       * EXCLUDE (user_id)
FROM append_search_history
QUALIFY position <= 10
