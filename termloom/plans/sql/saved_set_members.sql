WITH lists AS (
    SELECT id, source_type, json_extract(if(json_valid(concepts), concepts, '[]'), '$[*]') AS items
    FROM saved_code_sets
    WHERE source_type IN ('OMOP', 'UMLS')
),
items AS (
    SELECT id, source_type, source_type = 'OMOP' AS omop, unnest(items) AS item,
           generate_subscripts(items, 1)::INTEGER AS position
    FROM lists
)
SELECT id, position, source_type,
       if(omop, try_cast(item ->> 'hierarchy_concept_id' AS BIGINT), NULL) AS concept_id,
       if(omop, NULL, item ->> 'code') AS code,
       if(omop, item ->> 'concept_name', item ->> 'term') AS name,
       if(omop, item ->> 'vocabulary_id', item ->> 'vocabulary') AS vocabulary,
       if(omop, item ->> 'concept_class_id', NULL) AS concept_class_id,
       if(omop, item ->> 'root_term', NULL) AS root_term,
       if(omop, item ->> 'domain_id', NULL) AS domain_id,
       if(omop, NULL, item ->> 'sourceConcept') AS source_concept
FROM items
