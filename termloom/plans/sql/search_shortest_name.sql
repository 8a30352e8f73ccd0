-- uses: logged_searches, scoped_concepts, map_to_standard
WITH texts AS MATERIALIZED (
    SELECT concept_id, lower(d.domain_id) AS domain, d.domain_id = c.domain_id AS in_domain,
           lower(search_text) AS text
    FROM scoped_concepts c JOIN domain_vocabularies d USING (vocabulary_id)
    WHERE search_class
),
hits AS MATERIALIZED (
    SELECT search_id, concept_id, unnest(if(in_domain, [1, 2], [2])) AS version
    FROM logged_searches JOIN texts ON domain = lower(domain_type)
    WHERE kind = 'concept' AND length(trimmed) >= 2 AND text LIKE '%' || term || '%'
)
SELECT search_id, version,
       row_number() OVER (
           PARTITION BY search_id, version
           ORDER BY length(search_result), concept_id,
                    if(tier = 0, m.std_concept_id, NULL) NULLS LAST
       )::INTEGER AS position,
       if(tier = 0, standard_name, NULL) AS standard_name,
       if(tier = 0, std_concept_id, NULL) AS std_concept_id,
       if(tier = 0, standard_code, NULL) AS standard_code,
       if(tier = 0, standard_vocabulary, NULL) AS standard_vocabulary,
       if(tier = 0, concept_class_id, NULL) AS concept_class_id,
       search_result, searched_code, searched_concept_class_id, searched_vocabulary AS vocabulary_id
FROM hits JOIN map_to_standard m ON searched_concept_id = concept_id
QUALIFY position <= 75
