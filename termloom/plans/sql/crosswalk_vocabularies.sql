-- uses: scoped_concepts, map_to_standard
WITH meanings AS (
    SELECT concept_id, domain_id, vocabulary_id, concept_code, std_concept_id
    FROM scoped_concepts JOIN map_to_standard ON searched_concept_id = concept_id
    WHERE listed AND tier < 2
),
upward(low, high, steps) AS (
    SELECT descendant_concept_id, ancestor_concept_id, min_levels_of_separation
    FROM concept_ancestor
    UNION
    SELECT concept_id, concept_id, 0 FROM concept
),
nearest AS (
    SELECT s.concept_id, t.concept_id AS target_concept_id,
           t.vocabulary_id AS target_vocabulary_id, t.concept_code AS target_code,
           min(steps) AS steps
    FROM meanings s
    JOIN upward ON low = s.std_concept_id
    JOIN meanings t ON t.std_concept_id = high AND t.domain_id = s.domain_id
    WHERE t.vocabulary_id <> s.vocabulary_id
    GROUP BY s.concept_id, t.concept_id, t.vocabulary_id, t.concept_code
    QUALIFY 1 = rank() OVER (PARTITION BY s.concept_id, t.vocabulary_id ORDER BY min(steps))
)
SELECT concept_id AS source_concept_id, vocabulary_id AS source_vocabulary_id,
       concept_code AS source_code, target_concept_id, target_vocabulary_id, target_code, steps
FROM scoped_concepts LEFT JOIN nearest USING (concept_id)
WHERE listed
