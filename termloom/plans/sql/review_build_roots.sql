-- uses: request_entries, domain_vocabularies
WITH entries AS (
    SELECT set_id, place, concept_id, domain_id
    FROM request_entries LEFT JOIN concept USING (concept_id)
    WHERE hierarchical
),
examined AS (
    SELECT *,
           domain_id IN (SELECT domain_id FROM domain_vocabularies) AS supported,
           place > min(place) OVER (PARTITION BY set_id, concept_id) AS seen_before,
           (SELECT min(other.concept_id)
            FROM entries other JOIN concept_ancestor ON ancestor_concept_id = other.concept_id
            WHERE other.set_id = e.set_id AND other.domain_id = e.domain_id
              AND other.concept_id <> e.concept_id
              AND descendant_concept_id = e.concept_id) AS above
    FROM entries e
)
SELECT set_id, place::INTEGER AS position, concept_id, domain_id,
       CASE WHEN domain_id IS NULL THEN 'unknown'
            WHEN seen_before THEN 'repeated'
            WHEN NOT supported THEN 'unsupported'
            WHEN above IS NOT NULL THEN 'covered'
            ELSE 'ok' END AS status,
       if(status = 'covered', above, NULL) AS covered_by
FROM examined
