-- The standard concepts of each vocabulary and code.
-- uses: map_to_standard
SELECT DISTINCT searched_vocabulary AS vocabulary_id, searched_code AS code, std_concept_id,
       standard_vocabulary, standard_code, domain_id AS standard_domain
FROM map_to_standard JOIN concept ON concept_id = std_concept_id
WHERE tier IN (0, 1)
