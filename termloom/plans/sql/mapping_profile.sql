-- uses: mapping_edges
SELECT domain_id, vocabulary_id, count(DISTINCT c.concept_id) AS concepts,
       count(DISTINCT source_id) AS mapped, count(DISTINCT a.concept_id) AS with_attributes,
       max(min_levels_of_separation) AS deepest_target
FROM concept c
LEFT JOIN mapping_edges ON source_id = c.concept_id
LEFT JOIN concept_ancestor ON descendant_concept_id = target_id
LEFT JOIN concept_attribute a ON a.concept_id = c.concept_id
WHERE valid_start_date <= DATE '2026-01-01'
GROUP BY ALL
