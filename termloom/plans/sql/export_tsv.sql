-- uses: refine_code_sets
SELECT DISTINCT set_id, 1 AS line_no,
       concat_ws(chr(9), 'CHILD_VOCABULARY_ID', 'CHILD_CODE', 'CHILD_NAME') AS line
FROM refine_code_sets
UNION ALL
SELECT set_id, 1 + row_number() OVER (PARTITION BY set_id ORDER BY position)::INTEGER,
       concat_ws(chr(9), child_vocabulary_id, child_code, child_name)
FROM refine_code_sets
