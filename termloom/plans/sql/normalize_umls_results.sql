WITH responses AS (
    SELECT search_id,
           if(len(filters.vocabularies) > 0, filters.vocabularies,
              ['ICD10CM', 'SNOMEDCT_US', 'ICD9CM', 'RXNORM', 'NDC', 'ATC', 'CPT', 'HCPCS', 'LNC'])
               AS wanted,
           json_extract(if(json_valid(response), response, '{}'), '$.result.results[*]') AS items
    FROM (SELECT DISTINCT * FROM search_log)
    WHERE kind = 'umls'
),
results AS (
    SELECT search_id, wanted, place, (item ->> 'ui') AS code, (item ->> 'rootSource') AS vocabulary,
           (item ->> 'name') AS term, (item ->> 'uri') AS uri,
           coalesce((item -> 'semanticTypes')::VARCHAR[], []) AS semantic_types
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM responses)
)
SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id ORDER BY lower(vocabulary), lower(code), place
       )::INTEGER AS position,
       code, vocabulary, term, code AS source_concept, uri, semantic_types
FROM results
WHERE code IS NOT NULL AND list_contains(wanted, vocabulary)
