-- For reports that need no second file.
-- uses: export_saved_report
SELECT id, file_name, id || '_' || left(file_name[:-5], 200) || '.txt' AS path,
       strlen(report) AS bytes
FROM export_saved_report
