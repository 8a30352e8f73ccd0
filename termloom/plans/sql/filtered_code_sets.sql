-- The built rows that pass their request's vocabulary and attribute choice.
-- uses: built_code_sets
SELECT c.*,
       coalesce(len(list_filter(r.excluded, lambda entry:
           entry.vocabulary_id = child_vocabulary_id AND entry.code = child_code
       )), 0) > 0 AS is_excluded
FROM built_code_sets c JOIN build_requests r USING (set_id)
WHERE (coalesce(len(vocabularies), 0) = 0 OR list_contains(vocabularies, child_vocabulary_id))
  AND (coalesce(attribute_name, '') = '' OR coalesce(attribute_value, '') = ''
       OR (attribute_name = c.concept_attribute AND attribute_value = value))
