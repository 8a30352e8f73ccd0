-- uses: mapping_edges
WITH RECURSIVE links AS (
    SELECT unnest([source_id, target_id]) AS one, unnest([target_id, source_id]) AS other
    FROM mapping_edges
    WHERE source_id IN (SELECT concept_id FROM concept)
      AND target_id IN (SELECT concept_id FROM concept)
),
connected(concept_id, reached) AS (
    SELECT concept_id, concept_id FROM concept
    UNION
    SELECT concept_id, other FROM connected JOIN links ON one = reached
)
SELECT connected.concept_id, min(reached) AS component_id, count(*) AS component_size,
       count(*) FILTER (standard_concept = 'S') AS standard_count
FROM connected JOIN concept ON concept.concept_id = reached
GROUP BY ALL
