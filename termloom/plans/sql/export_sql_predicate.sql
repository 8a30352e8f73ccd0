-- uses: refine_code_sets
WITH clauses AS (
    SELECT set_id, min(position) AS first_position,
           printf('VOCABULARY_ID = ''%s'' AND CODE IN (''%s'')',
                  replace(child_vocabulary_id, '''', ''''''),
                  string_agg(replace(child_code, '''', ''''''), ''',''' ORDER BY position)
                  ) AS clause
    FROM refine_code_sets
    GROUP BY set_id, child_vocabulary_id
)
SELECT set_id, string_agg(clause, e'\nOR ' ORDER BY first_position) AS predicate
FROM clauses
GROUP BY set_id
