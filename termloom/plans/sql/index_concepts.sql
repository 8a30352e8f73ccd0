-- uses: scoped_concepts, lab_test_catalog
SELECT search, count(*) AS concepts,
       sum(len(list_distinct(regexp_extract_all(lower(search_text), '[^ ]+'))))::BIGINT AS postings
FROM (
    SELECT 'search' AS search, search_text FROM scoped_concepts WHERE searchable
    UNION ALL
    SELECT 'lab', search_text
    FROM scoped_concepts SEMI JOIN lab_test_catalog ON std_concept_id = concept_id
)
GROUP BY search
