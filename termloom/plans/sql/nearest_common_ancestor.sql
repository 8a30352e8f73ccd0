-- uses: request_entries
WITH placed AS (
    SELECT DISTINCT set_id, concept_id FROM request_entries
    WHERE concept_id IN (SELECT descendant_concept_id FROM concept_ancestor)
),
sizes AS (SELECT set_id, count(*) AS members FROM placed GROUP BY ALL HAVING count(*) >= 2),
candidates AS (
    SELECT set_id, count(*) AS members, ancestor_concept_id, concept_name AS ancestor_name,
           sum(min_levels_of_separation)::BIGINT AS total_steps
    FROM placed
    JOIN concept_ancestor ON descendant_concept_id = placed.concept_id
    JOIN concept ON concept.concept_id = ancestor_concept_id
    GROUP BY ALL
)
SELECT set_id, members, ancestor_concept_id, ancestor_name, total_steps
FROM sizes LEFT JOIN candidates USING (set_id, members)
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY total_steps, ancestor_concept_id) = 1
