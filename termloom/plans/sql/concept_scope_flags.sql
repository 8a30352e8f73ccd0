-- uses: scoped_concepts
SELECT concept_id, is_valid, listed, searchable, buildable FROM scoped_concepts
