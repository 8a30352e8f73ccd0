-- uses: saved_set_members, map_to_standard
WITH matched AS (
    SELECT id, position, vocabulary, code, count(c.concept_id) AS matches,
           first(c.concept_id ORDER BY coalesce(invalid_reason, '') <> '', c.concept_id)
               AS concept_id
    FROM saved_set_members
    LEFT JOIN concept c ON concept_code = code AND vocabulary_id = CASE vocabulary
        WHEN 'SNOMEDCT_US' THEN 'SNOMED' WHEN 'RXNORM' THEN 'RxNorm'
        WHEN 'CPT' THEN 'CPT4' WHEN 'LNC' THEN 'LOINC' ELSE vocabulary END
    WHERE source_type = 'UMLS'
    GROUP BY id, position, vocabulary, code
),
meanings AS (
    SELECT searched_concept_id AS concept_id, list_sort(list(DISTINCT std_concept_id)) AS ids
    FROM map_to_standard
    WHERE tier < 2
    GROUP BY ALL
)
SELECT matched.*, coalesce(ids, []) AS std_concept_ids,
       CASE WHEN matches = 0 THEN 'unmatched'
            WHEN position > min(position) OVER (PARTITION BY id, concept_id) THEN 'repeated'
            ELSE 'converted' END AS status
FROM matched LEFT JOIN meanings USING (concept_id)
