-- uses: typed_release_fields
SELECT * FROM typed_release_fields
WHERE CASE file_name
    WHEN 'CONCEPT.csv' THEN
        numbers[1] IS NOT NULL AND length(texts[2]) <= 255 AND length(texts[3]) <= 20
        AND length(texts[4]) <= 20 AND length(texts[5]) <= 20
        AND coalesce(length(texts[6]), 0) <= 1 AND length(texts[7]) <= 50
        AND dates[8] IS NOT NULL AND dates[9] IS NOT NULL AND coalesce(length(texts[10]), 0) <= 1
    WHEN 'CONCEPT_ANCESTOR.csv' THEN
        numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
        AND try_cast(numbers[3] AS INTEGER) IS NOT NULL
        AND try_cast(numbers[4] AS INTEGER) IS NOT NULL
    WHEN 'CONCEPT_RELATIONSHIP.csv' THEN
        numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL AND length(texts[3]) <= 20
        AND dates[4] IS NOT NULL AND dates[5] IS NOT NULL AND coalesce(length(texts[6]), 0) <= 1
END
