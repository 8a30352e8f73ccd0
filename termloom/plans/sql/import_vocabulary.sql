-- uses: load_concept, load_concept_ancestor, load_concept_relationship
WITH loads(table_name, file, rows_loaded) AS (
    SELECT 'concept', 'CONCEPT.csv', count(*) FROM load_concept
    UNION ALL
    SELECT 'concept_ancestor', 'CONCEPT_ANCESTOR.csv', count(*) FROM load_concept_ancestor
    UNION ALL
    SELECT 'concept_relationship', 'CONCEPT_RELATIONSHIP.csv', count(*)
    FROM load_concept_relationship
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM release_lines WHERE file_name = file AND line_no <> 1)
               AS lines_read,
           (SELECT count(*) FROM well_formed_release_lines WHERE file_name = file) AS well_formed
    FROM loads
)
SELECT table_name, lines_read, rows_loaded, lines_read - well_formed AS rows_invalid,
       well_formed - rows_loaded AS rows_superseded
FROM counted
