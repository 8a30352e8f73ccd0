-- uses: saved_set_codes
SELECT id, person_id, count(*) AS records, count(DISTINCT service_date) AS service_days,
       min(service_date) AS first_date, max(service_date) AS last_date
FROM saved_set_codes JOIN coded_records USING (vocabulary_id, code)
WHERE person_id IS NOT NULL
GROUP BY ALL
