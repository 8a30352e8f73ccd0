-- uses: logged_searches, scoped_concepts, map_to_standard
WITH texts AS MATERIALIZED (
    SELECT concept_id, lower(domain_id) AS domain, lower(search_text) AS text
    FROM scoped_concepts
    WHERE searchable
),
hits AS MATERIALIZED (
    SELECT search_id, term, trimmed, concept_id
    FROM logged_searches JOIN texts ON domain = lower(domain_type)
    WHERE kind = 'concept' AND length(trimmed) >= 2
      AND CASE WHEN text NOT LIKE outline THEN false
               WHEN contains(term, '[') THEN regexp_matches(text, pattern) ELSE true END
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY
           (regexp_full_match(term, '[+-]?[0-9]+')
               AND try_cast(term AS BIGINT) IS NOT DISTINCT FROM concept_id) DESC,
           (term = lower(searched_code)) DESC,
           tier,
           abs(length(trimmed) - length(rtrim(search_result, ' '))),
           lower(search_result), searched_concept_id, std_concept_id
       )::INTEGER AS position,
       m.* EXCLUDE (tier)
FROM hits JOIN map_to_standard m ON searched_concept_id = concept_id
QUALIFY position <= 1000
