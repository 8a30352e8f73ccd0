-- uses: search_concepts
WITH keyed AS (
    SELECT search_result,
           list_transform(
               regexp_extract_all(strip_accents(lower(search_result)), '(?s)[0-9]+|.'),
               lambda piece: CASE
                   WHEN piece[1] BETWEEN '0' AND '9'
                   THEN {'sign': '0', 'size': len(ltrim(piece, '0')), 'digits': ltrim(piece, '0')}
                   ELSE {'sign': piece, 'size': 0, 'digits': ''}
               END
           ) AS pieces
    FROM (SELECT DISTINCT search_result FROM search_concepts)
)
SELECT search_id, position, search_result,
       row_number() OVER (PARTITION BY search_id ORDER BY pieces, position)::INTEGER
           AS ascending_position,
       row_number() OVER (PARTITION BY search_id ORDER BY pieces DESC, position)::INTEGER
           AS descending_position
FROM search_concepts JOIN keyed USING (search_result)
