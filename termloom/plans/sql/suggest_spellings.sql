-- uses: logged_searches, scoped_concepts
WITH names AS MATERIALIZED (
    SELECT concept_id, lower(domain_id) AS domain, lower(concept_code) AS code,
           lower(concept_name) AS name
    FROM scoped_concepts
    WHERE searchable
),
asked AS (
    SELECT DISTINCT term, lower(domain_type) AS domain
    FROM logged_searches
    WHERE kind = 'concept' AND regexp_full_match(term, '\pL{5,}')
),
unanswered AS MATERIALIZED (
    FROM asked
    EXCEPT
    SELECT term, domain FROM asked JOIN names USING (domain)
    WHERE contains(code, term) OR contains(name, term)
),
words AS (
    SELECT domain, word, count(DISTINCT concept_id) AS concepts
    FROM (SELECT concept_id, domain, unnest(regexp_extract_all(name, '\pL+')) AS word FROM names)
    GROUP BY ALL
),
close AS MATERIALIZED (
    -- This distance counts bytes, so it only narrows the pairs down.
    FROM unanswered JOIN words USING (domain) WHERE levenshtein(term, word) <= 4
)
SELECT term, domain,
       row_number() OVER (PARTITION BY term, domain ORDER BY concepts DESC, word)::INTEGER AS rank,
       word AS suggestion, concepts
FROM close
WHERE list_bool_or(list_transform(range(1, length(term) + 2), lambda i:
    left(term, i - 1) || substr(term, i + 1) = word
    OR left(word, i - 1) || substr(word, i + 1) IN (term, left(term, i - 1) || substr(term, i + 1))
))
QUALIFY rank <= 3
