-- uses: saved_set_members
SELECT DISTINCT id, vocabulary_id, concept_code AS code
FROM saved_set_members JOIN concept USING (concept_id)
