-- uses: load_concept
SELECT *, 'untouched' AS change FROM concept ANTI JOIN load_concept USING (concept_id)
UNION ALL
SELECT *, 'inserted' FROM load_concept ANTI JOIN concept USING (concept_id)
UNION ALL
SELECT *, 'same' FROM (FROM load_concept INTERSECT FROM concept)
UNION ALL
SELECT *, 'updated'
FROM (FROM load_concept EXCEPT FROM concept) SEMI JOIN concept USING (concept_id)
