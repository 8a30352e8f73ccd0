-- uses: code_set_cohorts, standardize_records
WITH members AS (
    SELECT id, person_id, first_date, count(*) OVER (PARTITION BY id) AS cohort_persons
    FROM code_set_cohorts
    WHERE first_date IS NOT NULL
)
SELECT id, if(service_date < first_date, 'before', 'after') AS period, std_concept_id,
       concept_name, domain_id, count(DISTINCT person_id) AS persons, cohort_persons,
       count(DISTINCT person_id) / cohort_persons AS share
FROM members
JOIN standardize_records USING (person_id)
JOIN concept ON concept_id = std_concept_id
WHERE abs(service_date - first_date) BETWEEN 1 AND 365
GROUP BY id, period, std_concept_id, concept_name, domain_id, cohort_persons
HAVING persons >= 5
