-- Each row of the records once per concept that it falls under.
-- uses: code_meanings
WITH meant AS MATERIALIZED (
    SELECT row_no, person_id, std_concept_id
    FROM (SELECT *, row_number() OVER () AS row_no FROM coded_records)
    JOIN code_meanings USING (vocabulary_id, code)
)
SELECT row_no, person_id, concept_id, bool_or(own) AS own
FROM (
    SELECT row_no, person_id, std_concept_id AS concept_id, true AS own FROM meant
    UNION ALL
    SELECT row_no, person_id, concept_id, false
    FROM meant
    JOIN concept_ancestor ON descendant_concept_id = std_concept_id
    JOIN concept ON concept_id = ancestor_concept_id
)
GROUP BY ALL
