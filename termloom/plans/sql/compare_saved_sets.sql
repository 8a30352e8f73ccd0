-- uses: saved_set_members
WITH successions AS (
    SELECT id, lag(id) OVER (
        PARTITION BY lower(user_id), code_set_name, source_type ORDER BY created_at NULLS FIRST, id
    ) AS previous_id
    FROM saved_code_sets SEMI JOIN saved_set_members USING (id)
    QUALIFY previous_id IS NOT NULL
),
keyed AS (
    SELECT id AS holder,
           if(source_type = 'OMOP', concept_id::VARCHAR, vocabulary || ':' || code) AS member_key
    FROM saved_set_members
    WHERE member_key IS NOT NULL
),
newer AS (SELECT id, previous_id, member_key FROM successions JOIN keyed ON holder = id),
older AS (SELECT id, previous_id, member_key FROM successions JOIN keyed ON holder = previous_id)
SELECT *, 'added' AS change FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)
