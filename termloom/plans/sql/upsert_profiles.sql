WITH changes AS (
    SELECT DISTINCT action_id, lower(user_id) AS user_id, acted_at, email,
           nullif(display_name, '') AS display_name, nullif(preferences, '') AS preferences
    FROM user_actions
    WHERE action = 'save_profile' AND length(email) BETWEEN 1 AND 255
      AND coalesce(length(display_name), 0) <= 100
),
accepted AS (
    FROM (
        SELECT *, first(user_id) OVER (PARTITION BY lower(email) ORDER BY action_id) AS claimant
        FROM changes
    ) c
    WHERE CASE
        WHEN lower(c.email) IN (SELECT lower(email) FROM user_profiles) THEN EXISTS (
            FROM user_profiles p WHERE lower(p.email) = lower(c.email) AND p.user_id = c.user_id
        )
        ELSE claimant = c.user_id
    END
),
latest AS (
    SELECT *, min(acted_at) OVER (PARTITION BY user_id) AS first_at
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY acted_at DESC, action_id DESC) = 1
)
FROM user_profiles ANTI JOIN latest USING (user_id)
UNION ALL
SELECT l.user_id, l.email, l.display_name, l.preferences,
       if(p.user_id IS NULL, first_at, p.created_at), acted_at, coalesce(p.is_approved, false)
FROM latest l LEFT JOIN user_profiles p ON p.user_id = l.user_id
