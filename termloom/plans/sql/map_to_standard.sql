-- uses: mapping_edges
WITH resolved AS (
    SELECT own.concept_id AS own_id, coalesce(target.concept_id, own.concept_id) AS shown_id,
           CASE WHEN target.concept_id IS NOT NULL THEN 0
                WHEN own.standard_concept = 'S' THEN 1 ELSE 2 END AS tier
    FROM concept own
    LEFT JOIN mapping_edges ON source_id = own.concept_id
    LEFT JOIN (FROM concept WHERE standard_concept = 'S') target ON target.concept_id = target_id
)
SELECT shown.concept_name AS standard_name, shown.concept_id AS std_concept_id,
       shown.concept_code AS standard_code, shown.vocabulary_id AS standard_vocabulary,
       shown.concept_class_id, own.concept_name AS search_result,
       own.concept_id AS searched_concept_id, own.concept_code AS searched_code,
       own.vocabulary_id AS searched_vocabulary, own.concept_class_id AS searched_concept_class_id,
       concat_ws(' ', own.concept_id, own.concept_code, own.concept_name) AS searched_term, tier
FROM resolved
JOIN concept own ON own.concept_id = own_id
JOIN concept shown ON shown.concept_id = shown_id
