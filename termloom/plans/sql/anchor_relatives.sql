-- Every ancestor and descendant of every requested concept, before any policy applies.
-- uses: request_entries, scoped_concepts
WITH links(anchor_id, relative_id, steps_away, upward) AS (
    SELECT descendant_concept_id, ancestor_concept_id, min_levels_of_separation, true
    FROM concept_ancestor
    UNION ALL
    SELECT ancestor_concept_id, descendant_concept_id, -min_levels_of_separation, false
    FROM concept_ancestor
)
SELECT anchor_id, steps_away, r.concept_name, r.concept_id AS hierarchy_concept_id, r.concept_code,
       r.vocabulary_id, r.concept_class_id, a.concept_name AS root_term, upward,
       a.domain_id = 'Drug' AS drug_anchor, a.listed AS anchor_listed,
       d.domain_id IS NOT NULL AS listed,
       r.vocabulary_id = 'ATC' AND r.atc_class AS atc,
       r.vocabulary_id = 'RxNorm' AND r.concept_class_id IN ('Clinical Drug', 'Ingredient')
           AS rxnorm
FROM links
JOIN scoped_concepts a ON a.concept_id = anchor_id
JOIN scoped_concepts r ON r.concept_id = relative_id
LEFT JOIN domain_vocabularies d ON d.domain_id = a.domain_id AND d.vocabulary_id = r.vocabulary_id
WHERE anchor_id <> 0 AND anchor_id IN (SELECT concept_id FROM request_entries)
