-- uses: logged_searches
WITH paused AS (
    SELECT lower(user_id) AS person, searched_at, term,
           searched_at - lag(searched_at) OVER (PARTITION BY lower(user_id) ORDER BY searched_at)
               AS pause
    FROM logged_searches
    WHERE searched_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY person ORDER BY searched_at) AS session_no
    FROM paused
)
SELECT person AS user_id, min(searched_at) AS started_at, max(searched_at) AS ended_at,
       count(*) AS searches, count(DISTINCT nullif(term, '')) AS terms
FROM numbered
GROUP BY person, session_no
