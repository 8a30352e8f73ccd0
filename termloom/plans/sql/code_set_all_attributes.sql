-- uses: requested_paths
SELECT set_id, child_concept_id, a.concept_attribute,
       coalesce(list_sort(list(DISTINCT value) FILTER (value <> '')), []) AS attribute_values
FROM requested_paths JOIN concept_attribute a ON concept_id = descendant_concept_id
WHERE a.concept_attribute <> ''
GROUP BY ALL
