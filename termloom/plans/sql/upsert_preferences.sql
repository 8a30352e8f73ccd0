WITH stored AS (
    SELECT user_id, if(json_valid(preferences), preferences, '{}') AS fields FROM user_profiles
),
changes AS (
    SELECT lower(user_id) AS user_id, acted_at, action_id,
           if(json_valid(preferences), preferences, '{}') AS fields
    FROM user_actions
    WHERE action = 'save_preferences'
),
changed AS (
    SELECT user_id, max(acted_at) AS updated_at,
           any_value(fields ->> 'default_domain' ORDER BY acted_at DESC, action_id DESC) AS domain,
           any_value(fields ->> 'theme' ORDER BY acted_at DESC, action_id DESC) AS theme
    FROM changes
    GROUP BY user_id
)
SELECT user_id, coalesce(domain, fields ->> 'default_domain') AS default_domain,
       coalesce(theme, fields ->> 'theme') AS theme, updated_at
FROM stored FULL JOIN changed USING (user_id)
