WITH lists AS (
    SELECT axis, json_extract(if(json_valid(content), content, '[]'), '$[*]') AS entries
    FROM lab_rollup_files
    WHERE axis IN ('scale', 'time', 'system', 'property')
),
entries AS (
    SELECT axis, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists
)
SELECT axis, (entry ->> 'raw_value') AS raw_value,
       CASE axis WHEN 'scale' THEN entry ->> 'label'
                 WHEN 'time' THEN entry ->> 'time_bucket'
                 WHEN 'system' THEN entry ->> 'system_category'
                 ELSE entry ->> 'property_group' END AS label,
       (entry -> 'flags')::VARCHAR[] AS flags
FROM entries
WHERE raw_value IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY axis, raw_value)
