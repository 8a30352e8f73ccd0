-- uses: logged_searches, lab_test_catalog
WITH tests AS MATERIALIZED (
    SELECT *, lower(concat_ws(' ', std_concept_id, searched_code, search_result)) AS text
    FROM lab_test_catalog
)
SELECT term,
       row_number() OVER (PARTITION BY term ORDER BY vocabulary_id, std_concept_id)::INTEGER
           AS position,
       tests.* EXCLUDE (text)
FROM (SELECT DISTINCT term, outline, pattern FROM logged_searches WHERE kind = 'lab')
JOIN tests ON CASE WHEN text NOT LIKE outline THEN false
                   WHEN contains(term, '[') THEN regexp_matches(text, pattern) ELSE true END
