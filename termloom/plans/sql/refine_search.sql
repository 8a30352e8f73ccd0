-- uses: search_concepts
SELECT r.*
FROM search_concepts r JOIN logged_searches s USING (search_id)
WHERE s.filters IS NOT NULL
  AND (coalesce(len(s.filters.vocabularies), 0) = 0
       OR list_contains(s.filters.vocabularies, searched_vocabulary))
  AND coalesce(s.filters.concept_class, '') IN ('', searched_concept_class_id)
  AND (coalesce(length(s.filters.text), 0) < 2
       OR contains(lower(searched_term), lower(s.filters.text))
       OR contains(lower(standard_name), lower(s.filters.text))
       OR contains(lower(standard_code), lower(s.filters.text)))
