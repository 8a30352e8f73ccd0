-- uses: saved_set_members
WITH entries AS (
    SELECT *, if(source_type = 'OMOP', concept_id::VARCHAR, code) AS entry FROM saved_set_members
),
sections AS (
    SELECT id, min(position) AS first_position,
           printf(e'%s (%d codes):\n%s\n\n', vocabulary, count(*),
                  string_agg(entry, ', ' ORDER BY position)) AS section
    FROM entries
    WHERE vocabulary IS NOT NULL AND entry IS NOT NULL
    GROUP BY id, vocabulary
),
bodies AS (
    SELECT id, string_agg(section, '' ORDER BY first_position) AS body FROM sections GROUP BY id
)
SELECT id, regexp_replace(code_set_name, '[^A-Za-z0-9]', '_', 'g') || '.txt' AS file_name,
       concat('Code Set: ', code_set_name, e'\n',
              'Description: ' || nullif(description, '') || e'\n',
              'Total Concepts: ', members, e'\n',
              e'Generated: 2026-01-01 00:00:00\n\n', repeat('=', 80), e'\n\n', body) AS report
FROM saved_code_sets
JOIN (SELECT id, count(*) AS members FROM entries GROUP BY id) USING (id)
LEFT JOIN bodies USING (id)
