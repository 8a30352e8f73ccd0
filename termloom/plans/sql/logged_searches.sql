-- Each search once, with its term as a LIKE pattern and, for brackets, as a regular expression.
SELECT *,
       regexp_replace(coalesce(search_term, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed,
       lower(trimmed) AS term,
       '%' || regexp_replace(term, '\[[^\]]*\]?', '_', 'g') || '%' AS outline,
       '(?s)' || array_to_string(list_transform(
           regexp_extract_all(term, '(?s)\[[^\]]*\]?|.'),
           lambda token: CASE
               WHEN token = '%' THEN '.*'
               WHEN token = '_' THEN '.'
               WHEN token[1] <> '[' THEN printf('\x{%x}', unicode(token))
               WHEN token[-1] <> ']' OR token IN ('[]', '[^]') THEN '\x{0}'
               ELSE if(token[2] = '^', '[^\x{0}', '[\x{0}') || array_to_string(list_transform(
                   regexp_extract_all(token[if(token[2] = '^', 3, 2):-2], '(?s).-.|.'),
                   lambda item: if(item[1] > item[-1], '',
                                   printf('\x{%x}-\x{%x}', unicode(item[1]), unicode(item[-1])))
               ), '') || ']'
           END
       ), '') AS pattern
FROM (SELECT DISTINCT * FROM search_log)
