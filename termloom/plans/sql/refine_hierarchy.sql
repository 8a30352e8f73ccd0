-- uses: explore_hierarchy
SELECT *, ['child', 'self', 'parent'][sign(steps_away) + 2] AS relation FROM explore_hierarchy
