-- uses: refine_code_sets
WITH domains AS (
    SELECT set_id, arg_min(domain_id, place) AS domain_id
    FROM request_entries JOIN concept USING (concept_id)
    GROUP BY set_id
),
packed AS (
    SELECT set_id, count(*)::INTEGER AS total_concepts,
           to_json(list({
               'hierarchy_concept_id': child_concept_id, 'concept_name': child_name,
               'vocabulary_id': child_vocabulary_id, 'concept_class_id': concept_class_id,
               'root_term': root_concept_name, 'domain_id': domain_id
           } ORDER BY position))::VARCHAR AS concepts
    FROM refine_code_sets JOIN domains USING (set_id)
    GROUP BY set_id
)
SELECT set_id AS id, lower(r.user_id) AS user_id, code_set_name,
       if(description <> '', description, strftime(requested_at, 'Saved on %Y-%m-%d'))
           AS description,
       concepts, total_concepts, 'OMOP' AS source_type, NULL::VARCHAR AS source_metadata,
       requested_at AS created_at, requested_at AS updated_at
FROM build_requests r JOIN packed USING (set_id)
WHERE length(code_set_name) BETWEEN 1 AND 200
  AND lower(r.user_id) IN (SELECT lower(user_id) FROM user_profiles)
  AND set_id NOT IN (SELECT s.id FROM saved_code_sets s)
