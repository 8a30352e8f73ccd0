-- uses: refine_code_sets
SELECT set_id, child_vocabulary_id, part, count(*) AS codes,
       printf('VOCABULARY_ID = ''%s'' AND CODE IN (''%s'')',
              replace(child_vocabulary_id, '''', ''''''),
              string_agg(replace(child_code, '''', ''''''), ''',''' ORDER BY position)) AS clause
FROM (
    SELECT *, ceil(row_number() OVER (
        PARTITION BY set_id, child_vocabulary_id ORDER BY position
    ) / 1000)::INTEGER AS part
    FROM refine_code_sets
)
GROUP BY set_id, child_vocabulary_id, part
