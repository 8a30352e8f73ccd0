-- uses: lab_test_catalog, load_lab_rollups
WITH labels AS (FROM load_lab_rollups WHERE label <> '')
SELECT std_concept_id,
       if(t.scale <> '', coalesce(a.label, t.scale), NULL) AS scale_label,
       if(t.system <> '', coalesce(b.label, 'Unknown / Other'), NULL) AS system_category,
       if(t.time <> '', coalesce(c.label, 'Unspecified / Other'), NULL) AS time_bucket,
       if(t.property <> '', coalesce(d.label, 'other'), NULL) AS property_group
FROM lab_test_catalog t
LEFT JOIN labels a ON a.axis = 'scale' AND a.raw_value = t.scale
LEFT JOIN labels b ON b.axis = 'system' AND b.raw_value = t.system
LEFT JOIN labels c ON c.axis = 'time' AND c.raw_value = t.time
LEFT JOIN labels d ON d.axis = 'property' AND d.raw_value = t.property
