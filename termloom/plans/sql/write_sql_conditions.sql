-- For conditions that need no second file.
-- uses: export_sql_predicate
SELECT set_id, 'codeset_' || set_id || '/condition.sql' AS path, strlen(predicate) AS bytes
FROM export_sql_predicate
