-- uses: standardize_records
WITH unmapped AS (
    SELECT vocabulary_id, code, count(*) AS records, count(DISTINCT person_id) AS persons,
           (vocabulary_id, code) IN (SELECT vocabulary_id, concept_code FROM concept) AS known
    FROM standardize_records
    WHERE std_concept_id IS NULL AND vocabulary_id IS NOT NULL AND code IS NOT NULL
    GROUP BY vocabulary_id, code
)
SELECT vocabulary_id, code, if(known, 'no_standard', 'unknown_code') AS reason, records, persons,
       if(known, NULL, (
           SELECT min(concept_id) FROM concept c
           WHERE translate(lower(c.vocabulary_id), ' .', '')
                   = translate(lower(u.vocabulary_id), ' .', '')
             AND translate(lower(c.concept_code), ' .', '') = translate(lower(u.code), ' .', '')
       )) AS likely_concept_id
FROM unmapped u
