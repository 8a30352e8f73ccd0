-- uses: build_code_sets, export_tsv, export_sql_predicate, save_code_sets
WITH texts AS (
    SELECT set_id, count(*) - 1 AS kept, (sum(strlen(line) + 1) - 1)::BIGINT AS tsv_bytes
    FROM export_tsv GROUP BY set_id
)
SELECT set_id,
       if(status <> 'built', status, if(kept IS NULL, 'filtered_out', 'exported')) AS status,
       code_count AS built, coalesce(kept, 0) AS kept, tsv_bytes, strlen(predicate) AS sql_bytes,
       set_id IN (SELECT id FROM save_code_sets) AS saved
FROM build_code_sets LEFT JOIN texts USING (set_id) LEFT JOIN export_sql_predicate USING (set_id)
