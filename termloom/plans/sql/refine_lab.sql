-- uses: search_lab_tests, lab_rollup_labels
SELECT search_id, std_concept_id, search_result, vocabulary_id, scale_label, system_category,
       time_bucket, panel_count,
       row_number() OVER (
           PARTITION BY search_id
           ORDER BY list_position(['LOINC', 'CPT4', 'HCPCS', 'SNOMED'], vocabulary_id),
                    std_concept_id
       )::INTEGER AS position,
       row_number() OVER (
           PARTITION BY search_id ORDER BY panel_count DESC, vocabulary_id, std_concept_id
       )::INTEGER AS panel_position
FROM logged_searches s
JOIN search_lab_tests USING (term)
JOIN lab_rollup_labels USING (std_concept_id)
WHERE kind = 'lab' AND s.filters IS NOT NULL
  AND (coalesce(len(s.filters.vocabularies), 0) = 0
       OR list_contains(s.filters.vocabularies, vocabulary_id))
  AND coalesce(s.filters.scale, '') IN ('', scale_label)
  AND coalesce(s.filters.system, '') IN ('', system_category)
  AND coalesce(s.filters.time, '') IN ('', time_bucket)
  AND contains(lower(search_result), lower(coalesce(s.filters.text, '')))
