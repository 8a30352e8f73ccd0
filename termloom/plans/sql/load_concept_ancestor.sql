-- uses: well_formed_release_lines
SELECT numbers[1] AS ancestor_concept_id, numbers[2] AS descendant_concept_id,
       try_cast(numbers[3] AS INTEGER) AS min_levels_of_separation,
       try_cast(numbers[4] AS INTEGER) AS max_levels_of_separation
FROM well_formed_release_lines
WHERE file_name = 'CONCEPT_ANCESTOR.csv'
QUALIFY line_id = max(line_id) OVER (PARTITION BY numbers[1], numbers[2])
