WITH RECURSIVE states AS (
    SELECT concept_id, coalesce(invalid_reason, '') = '' AS is_valid FROM concept
),
links AS (
    SELECT concept_id_1 AS old_id, min(concept_id_2) AS new_id
    FROM concept_relationship JOIN states ON concept_id = concept_id_2
    WHERE relationship_id = 'Concept replaced by' AND coalesce(invalid_reason, '') = ''
    GROUP BY concept_id_1
),
walks(start_id, at_id, is_valid, visited) AS (
    SELECT concept_id, concept_id, false, []::BIGINT[] FROM states WHERE NOT is_valid
    UNION ALL
    SELECT start_id, new_id, states.is_valid, list_append(visited, at_id)
    FROM walks JOIN links ON old_id = at_id JOIN states ON concept_id = new_id
    WHERE NOT walks.is_valid AND NOT list_contains(visited, at_id)
)
SELECT start_id AS concept_id,
       CASE WHEN is_valid THEN 'resolved'
            WHEN list_contains(visited, at_id) THEN 'cycle'
            ELSE 'dead_end' END AS status,
       if(is_valid, at_id, NULL) AS current_concept_id,
       if(is_valid, len(visited), NULL)::INTEGER AS hops
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY start_id)
