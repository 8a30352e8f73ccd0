-- Every concept with what the default policy says about it.
-- uses: domain_vocabularies
SELECT c.*,
       concat_ws(' ', concept_id, concept_code, concept_name) AS search_text,
       coalesce(invalid_reason, '') = '' AS is_valid,
       d.domain_id IS NOT NULL AS listed,
       regexp_full_match(concept_class_id, 'ATC (1st|2nd|3rd|4th|5th)') AS atc_class,
       c.domain_id <> 'Drug' OR concept_class_id IN (
           'Clinical Drug', 'Branded Drug', 'Ingredient', 'Clinical Pack', 'Branded Pack',
           'Quant Clinical Drug', 'Quant Branded Drug', '11-digit NDC') AS search_class,
       c.domain_id <> 'Drug' OR concept_class_id IN (
           'Clinical Drug', 'Branded Drug Form', 'Clinical Drug Form', 'Quant Branded Drug',
           'Quant Clinical Drug', '11-digit NDC') AS build_class,
       listed AND is_valid AND (search_class OR atc_class OR c.vocabulary_id = 'ATC') AS searchable,
       listed AND build_class AS buildable
FROM concept c
LEFT JOIN domain_vocabularies d ON d.domain_id = c.domain_id AND d.vocabulary_id = c.vocabulary_id
