-- uses: logged_searches, normalize_umls_results
WITH packed AS (
    SELECT search_id, count(*)::INTEGER AS total_concepts,
           '[' || string_agg(concat(
               '{"code":' || to_json(code), ',"vocabulary":' || to_json(vocabulary),
               if(term IS NULL, '', ',"term":' || to_json(term)),
               ',"sourceConcept":' || to_json(source_concept), '}'
           ), ',' ORDER BY position) || ']' AS concepts
    FROM normalize_umls_results
    GROUP BY search_id
)
SELECT search_id, lower(s.user_id) AS user_id, trimmed AS code_set_name,
       'UMLS search for "' || search_term || '" saved on 2026-01-01' AS description,
       concepts, total_concepts, 'UMLS' AS source_type,
       concat('{"search_term":', to_json(search_term),
              if(len(s.filters.vocabularies) > 0,
                 ',"selected_vocabularies":' || to_json(s.filters.vocabularies), ''),
              ',"total_results":', total_concepts, ',"saved_at":"2026-01-01T00:00:00.000Z"}')
           AS source_metadata
FROM logged_searches s JOIN packed USING (search_id)
WHERE length(trimmed) BETWEEN 1 AND 200
  AND lower(s.user_id) IN (SELECT lower(user_id) FROM user_profiles)
