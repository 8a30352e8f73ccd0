-- Every field of every data line, as text and also read as an integer and as a date.
-- uses: parse_delimited_lines
SELECT line_id, file_name, fields AS texts,
       list_transform(fields, lambda field: CASE
           WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT)
       END) AS numbers,
       list_transform(fields, lambda field: CASE
           WHEN field LIKE '0000%' THEN NULL
           WHEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
           THEN try_strptime(replace(field, '-', ''), '%Y%m%d')::DATE
       END) AS dates
FROM release_lines JOIN parse_delimited_lines USING (line_id)
WHERE line_no <> 1
