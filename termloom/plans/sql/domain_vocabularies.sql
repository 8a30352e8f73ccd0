-- The vocabularies of each domain under the default policy.
SELECT domain_id, unnest(vocabularies) AS vocabulary_id
FROM (VALUES
    ('Condition', ['ICD10CM', 'SNOMED', 'ICD9CM']),
    ('Observation', ['ICD10CM', 'SNOMED', 'LOINC', 'CPT4', 'HCPCS']),
    ('Drug', ['RxNorm', 'NDC', 'CPT4', 'CVX', 'HCPCS', 'ATC']),
    ('Measurement', ['LOINC', 'CPT4', 'SNOMED', 'HCPCS']),
    ('Procedure', ['CPT4', 'HCPCS', 'SNOMED', 'ICD09PCS', 'LOINC', 'ICD10PCS'])
) AS lists(domain_id, vocabularies)
