-- uses: well_formed_release_lines
SELECT numbers[1] AS concept_id_1, numbers[2] AS concept_id_2, texts[3] AS relationship_id,
       dates[4] AS valid_start_date, dates[5] AS valid_end_date, texts[6] AS invalid_reason
FROM well_formed_release_lines
WHERE file_name = 'CONCEPT_RELATIONSHIP.csv'
QUALIFY line_id = max(line_id) OVER (PARTITION BY numbers[1], numbers[2], texts[3])
