-- uses: load_concept, saved_set_members
SELECT DISTINCT s.id, lower(s.user_id) AS user_id, m.concept_id,
       coalesce(o.invalid_reason, '') = '' AND n.invalid_reason IS NOT NULL AS retired,
       regexp_replace(o.concept_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> n.concept_name AS renamed,
       o.domain_id <> n.domain_id AS moved,
       o.concept_name AS old_name, n.concept_name AS new_name
FROM saved_code_sets s
JOIN saved_set_members m ON m.id = s.id
JOIN concept o ON o.concept_id = m.concept_id
JOIN load_concept n ON n.concept_id = m.concept_id
WHERE retired OR renamed OR moved
