-- uses: refine_search
WITH added AS (
    SELECT cart_id, searched_concept_id AS concept_id, min(search_id) AS first_search_id
    FROM (
        FROM refine_search
        UNION ALL
        FROM search_concepts
        SEMI JOIN (FROM logged_searches WHERE filters IS NULL) USING (search_id)
    )
    JOIN logged_searches USING (search_id)
    WHERE cart_id IS NOT NULL
    GROUP BY ALL
)
SELECT cart_id,
       row_number() OVER (
           PARTITION BY cart_id ORDER BY lower(vocabulary_id), lower(concept_code), concept_id
       )::INTEGER AS position,
       concept_id AS child_concept_id, vocabulary_id AS child_vocabulary_id,
       concept_code AS child_code, concept_name AS child_name, concept_class_id, first_search_id
FROM added JOIN concept USING (concept_id)
