-- uses: explore_hierarchy
SELECT anchor_id, concept_class_id,
       count(*) FILTER (steps_away > 0) AS parent_count,
       count(*) FILTER (steps_away = 0) AS self_count,
       count(*) FILTER (steps_away < 0) AS child_count,
       count(*) AS n
FROM explore_hierarchy
GROUP BY ALL
