-- uses: search_lab_tests
WITH picked AS (
    SELECT term, concept_id, min(role) AS picked_as
    FROM (
        SELECT term, std_concept_id AS concept_id, 'Lab Test' AS role FROM search_lab_tests
        UNION ALL
        SELECT term, panel_id, 'Panel'
        FROM search_lab_tests JOIN panel_edges ON member_id = std_concept_id
    )
    GROUP BY ALL
)
SELECT term,
       row_number() OVER (
           PARTITION BY term ORDER BY lower(vocabulary_id), lower(concept_code), concept_id
       )::INTEGER AS position,
       concept_id AS child_concept_id, vocabulary_id AS child_vocabulary_id,
       concept_code AS child_code, concept_name AS child_name, concept_class_id, picked_as
FROM picked JOIN concept USING (concept_id)
