-- uses: requested_paths, drug_dose_forms
SELECT p.*, dose_form, dfg_name
FROM (
    SELECT DISTINCT root_concept_id, combo, descendant_concept_id, root_concept_name,
                    child_vocabulary_id, child_code, child_name, child_concept_id, concept_class_id,
                    combinationyesno
    FROM requested_paths
) p
LEFT JOIN drug_dose_forms ON concept_id = descendant_concept_id
