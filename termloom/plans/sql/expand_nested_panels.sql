-- uses: panel_edges
WITH RECURSIVE edges AS (
    FROM panel_edges
    WHERE panel_id <> member_id AND panel_id IN (SELECT concept_id FROM concept)
      AND member_id IN (SELECT concept_id FROM concept)
),
reached(panel, member, depth) USING KEY (panel, member) AS (
    SELECT DISTINCT panel_id, panel_id, 0 FROM edges
    UNION ALL
    SELECT DISTINCT r.panel, member_id, r.depth + 1
    FROM reached r JOIN edges ON panel_id = r.member
    WHERE NOT EXISTS (FROM recurring.reached s WHERE s.panel = r.panel AND s.member = member_id)
)
SELECT panel AS panel_concept_id, member AS member_concept_id, depth,
       member IN (SELECT panel_id FROM edges) AS is_panel
FROM reached
WHERE depth > 0
