WITH ids AS (SELECT concept_id FROM concept),
users AS (SELECT lower(user_id) FROM user_profiles),
counts(table_name, checks) AS (
    SELECT 'concept', MAP {
        'duplicate_key': count(*) - count(DISTINCT concept_id),
        'too_long': count(*) FILTER (
            length(concept_name) > 255 OR length(concept_code) > 50
            OR greatest(length(domain_id), length(vocabulary_id), length(concept_class_id)) > 20)
    } FROM concept
    UNION ALL
    SELECT 'concept_ancestor', MAP {
        'duplicate_key': count(*) - count(DISTINCT (ancestor_concept_id, descendant_concept_id)),
        'orphan': count(*) FILTER (
            ancestor_concept_id NOT IN (FROM ids) OR descendant_concept_id NOT IN (FROM ids))
    } FROM concept_ancestor
    UNION ALL
    SELECT 'concept_relationship', MAP {
        'duplicate_key': count(*) - count(DISTINCT (concept_id_1, concept_id_2, relationship_id)),
        'orphan': count(*) FILTER (concept_id_1 NOT IN (FROM ids) OR concept_id_2 NOT IN (FROM ids))
    } FROM concept_relationship
    UNION ALL
    SELECT 'concept_attribute', MAP {
        'missing_value': count(*) - count(concept_id),
        'orphan': count(concept_id) FILTER (concept_id NOT IN (FROM ids))
    } FROM concept_attribute
    UNION ALL
    SELECT 'user_profiles', MAP {
        'duplicate_key': count(*) - count(DISTINCT lower(user_id)),
        'duplicate_email': count(*) - count(DISTINCT lower(email)),
        'too_long': count(*) FILTER (length(email) > 255 OR length(display_name) > 100)
    } FROM user_profiles
    UNION ALL
    SELECT 'saved_code_sets', MAP {
        'duplicate_key': count(*) - count(DISTINCT id),
        'too_long': count(*) FILTER (length(code_set_name) > 200),
        'orphan': count(*) FILTER (lower(user_id) NOT IN (FROM users))
    } FROM saved_code_sets
    UNION ALL
    SELECT 'search_log', MAP {
        'duplicate_key': count(*) - count(DISTINCT search_id),
        'missing_value': count(*) - count(search_term),
        'too_long': count(*) FILTER (length(search_term) > 500 OR length(domain_type) > 50),
        'orphan': count(*) FILTER (lower(user_id) NOT IN (FROM users))
    } FROM search_log
)
SELECT table_name, unnest(map_keys(checks)) AS check_name, unnest(map_values(checks)) AS violations
FROM counts
