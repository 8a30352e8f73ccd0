-- uses: well_formed_release_lines
SELECT numbers[1] AS concept_id, texts[2] AS concept_name, texts[3] AS domain_id,
       texts[4] AS vocabulary_id, texts[5] AS concept_class_id, texts[6] AS standard_concept,
       texts[7] AS concept_code, dates[8] AS valid_start_date, dates[9] AS valid_end_date,
       texts[10] AS invalid_reason
FROM well_formed_release_lines
WHERE file_name = 'CONCEPT.csv'
QUALIFY line_id = max(line_id) OVER (PARTITION BY numbers[1])
