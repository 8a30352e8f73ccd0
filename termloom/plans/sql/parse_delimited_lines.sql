-- Cut at every quote, the parts of a line lie outside and inside quoting by turns.
WITH marked AS (
    SELECT line_id,
           array_to_string(list_transform(
               string_split(line, '"'),
               lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, '|', '"') ELSE part END
           ), '') AS text
    FROM release_lines
)
SELECT line_id,
       list_transform(
           string_split(text, '"'),
           lambda field: nullif(regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
       ) AS fields,
       len(string_split(text, '"'))::INTEGER AS field_count
FROM marked
