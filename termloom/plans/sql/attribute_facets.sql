-- uses: build_hierarchical
SELECT set_id, concept_attribute,
       coalesce(list_sort(list(DISTINCT value) FILTER (value <> '')), []) AS attribute_values
FROM build_hierarchical
WHERE concept_attribute <> ''
GROUP BY ALL
