-- uses: request_entries, scoped_concepts, mapping_edges
SELECT root.concept_id AS root_concept_id, child.vocabulary_id, count(*) AS code_count,
       row_number() OVER (
           PARTITION BY root.concept_id ORDER BY count(*) DESC, child.vocabulary_id
       )::INTEGER AS position
FROM concept root
JOIN concept_ancestor ON ancestor_concept_id = root.concept_id
JOIN mapping_edges ON target_id = descendant_concept_id
JOIN scoped_concepts child ON child.concept_id = source_id
WHERE child.domain_id = root.domain_id AND child.build_class
  AND root.concept_id IN (SELECT concept_id FROM request_entries)
GROUP BY root.concept_id, child.vocabulary_id
