-- uses: saved_set_members
SELECT id, row_number() OVER (PARTITION BY id ORDER BY m.position)::INTEGER AS position,
       concept_id AS hierarchy_concept_id, name AS concept_name, vocabulary AS vocabulary_id,
       concept_class_id, root_term, domain_id
FROM (
    FROM saved_set_members
    WHERE concept_id IS NOT NULL AND name = root_term
    QUALIFY position = min(position) OVER (PARTITION BY id, concept_id, root_term)
) m
