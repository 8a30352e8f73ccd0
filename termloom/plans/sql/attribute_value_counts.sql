-- uses: build_hierarchical
SELECT set_id, concept_attribute, value, count(*) AS codes
FROM build_hierarchical
WHERE concept_attribute <> '' AND value <> ''
GROUP BY ALL
