-- uses: request_entries
WITH found AS (
    SELECT set_id, list_sort(list(DISTINCT domain_id)) AS domains,
           bool_or(domain_id IN ('Condition', 'Drug')) AS expands,
           bool_or(domain_id IN ('Procedure', 'Measurement', 'Observation', 'Device')) AS lists
    FROM request_entries JOIN concept USING (concept_id)
    GROUP BY set_id
)
SELECT set_id, coalesce(domains, []) AS domains,
       CASE WHEN expands AND lists THEN 'mixed'
            WHEN expands THEN 'hierarchical'
            WHEN lists THEN 'direct' END AS recommendation
FROM build_requests LEFT JOIN found USING (set_id)
