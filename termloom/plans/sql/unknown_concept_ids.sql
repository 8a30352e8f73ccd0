-- uses: request_entries
SELECT concept_id FROM request_entries WHERE concept_id IS NOT NULL
EXCEPT
SELECT concept_id FROM concept
