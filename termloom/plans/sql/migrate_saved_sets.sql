-- uses: saved_set_members, resolve_replacements
WITH own AS (
    SELECT id, concept_id, position AS place, name, vocabulary, concept_class_id AS saved_class,
           current_concept_id AS successor_id
    FROM saved_set_members LEFT JOIN resolve_replacements USING (concept_id)
    WHERE concept_id IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY id, concept_id)
),
successors AS (SELECT DISTINCT id, successor_id AS concept_id FROM own WHERE successor_id IS NOT NULL)
SELECT id,
       row_number() OVER (PARTITION BY id ORDER BY place NULLS LAST, concept_id)::INTEGER AS position,
       concept_id,
       CASE WHEN place IS NULL THEN 'added'
            WHEN concept_name IS NULL THEN 'unknown'
            WHEN successor_id IS NOT NULL THEN 'replaced'
            WHEN invalid_reason <> '' THEN 'retired'
            WHEN name IS DISTINCT FROM concept_name THEN 'renamed'
            ELSE 'unchanged' END AS status,
       successor_id, coalesce(concept_name, name) AS concept_name,
       coalesce(vocabulary_id, vocabulary) AS vocabulary_id,
       coalesce(concept_class_id, saved_class) AS concept_class_id
FROM (FROM own FULL JOIN successors USING (id, concept_id)) LEFT JOIN concept USING (concept_id)
