SELECT * REPLACE (
    if(newly_approved, TIMESTAMP '2026-01-01 00:00:00', updated_at) AS updated_at,
    is_approved OR newly_approved AS is_approved
)
FROM (
    SELECT *,
           NOT is_approved AND (email ILIKE '%@example.org' OR email ILIKE 'batch.desk@example.net')
               AS newly_approved
    FROM user_profiles
)
