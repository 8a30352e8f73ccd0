-- uses: requested_paths, drug_dose_forms
WITH firsts AS (
    SELECT p.*, dose_form, dfg_name, a.concept_attribute, a.value
    FROM requested_paths p
    LEFT JOIN drug_dose_forms f ON f.concept_id = descendant_concept_id
    LEFT JOIN concept_attribute a ON a.concept_id = descendant_concept_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY set_id, child_concept_id
        ORDER BY place, steps, descendant_concept_id,
                 a.concept_attribute NULLS LAST, a.value NULLS LAST, dose_form NULLS LAST
    )
)
SELECT set_id,
       row_number() OVER (
           PARTITION BY set_id
           ORDER BY place, lower(child_vocabulary_id) DESC, steps, child_concept_id
       )::INTEGER AS position,
       root_concept_name, child_vocabulary_id, child_code, child_name, child_concept_id,
       concept_class_id, combinationyesno, dose_form, dfg_name, concept_attribute, value
FROM firsts
