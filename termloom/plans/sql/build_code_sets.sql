-- uses: built_code_sets
SELECT set_id,
       if(r.build_type IN ('direct', 'labtest'), r.build_type, 'hierarchical') AS build_type,
       CASE WHEN coalesce(len(concept_ids), 0) = 0 THEN 'rejected'
            WHEN count(child_concept_id) = 0 THEN 'empty'
            ELSE 'built' END AS status,
       count(child_concept_id) AS code_count,
       count(DISTINCT child_vocabulary_id) AS vocabulary_count
FROM build_requests r LEFT JOIN built_code_sets USING (set_id)
GROUP BY set_id, r.build_type, concept_ids
