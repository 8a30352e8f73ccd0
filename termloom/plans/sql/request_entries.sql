-- One row per entry of each request's list.
SELECT set_id, build_type, coalesce(build_type, '') NOT IN ('direct', 'labtest') AS hierarchical,
       upper(coalesce(combo_filter, 'ALL')) AS combo,
       unnest(concept_ids) AS concept_id, generate_subscripts(concept_ids, 1) AS place
FROM build_requests
