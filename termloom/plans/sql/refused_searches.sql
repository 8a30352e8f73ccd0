-- uses: logged_searches, domain_vocabularies
SELECT search_id, search_term, domain_type,
       CASE WHEN length(trimmed) < 2 THEN 'short_term'
            WHEN coalesce(domain_type, '') = '' THEN 'missing_domain'
            ELSE 'unsupported_domain' END AS reason
FROM logged_searches
WHERE kind = 'concept' AND (
    length(trimmed) < 2
    OR lower(coalesce(domain_type, '')) NOT IN (SELECT lower(domain_id) FROM domain_vocabularies)
)
