"""Naive DuckDB SQL reference implementations that define the expected output of the exact jobs."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)), lambda i: array_to_string(words[i:i + 1], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, size
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS text
    FROM documents
), uses AS (
    SELECT row, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_count, count(row) AS own_count
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *,
        1 + 1000000000::HUGEINT * (own_count + 5) // sum(own_count + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE own_count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length
    FROM texts WHERE kind = 'item' AND len(words) > 0
), places AS (
    SELECT kind, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM texts
), runs AS (
    SELECT *, list(word) OVER ahead AS run
    FROM places
    WINDOW ahead AS (PARTITION BY kind, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT kind, id, start, length, run[:length] AS passage
    FROM runs JOIN lengths ON length <= len(run)
    WHERE kind = 'document' OR length = least(size, 10)
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item, unnest(range(own.start, own.start + own.length)) place
    FROM windows own JOIN windows item USING (passage)
    WHERE own.kind = 'document' AND item.kind = 'item'
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
GROUP BY id
"""

_NEAREST_CENTROIDS_SQL = """
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN {book} USING (place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
"""

_UPDATED_CENTROIDS_SQL = """
    SELECT entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, any_value(centre)) AS centre
    FROM {book} LEFT JOIN (FROM components JOIN {nearest} USING (vec_id, part)) USING (entry, place)
    GROUP BY entry, place
"""

PRODUCT_CODES_SQL = f"""
WITH vectors AS (
    SELECT vec_id, label, row_number() OVER (ORDER BY vec_id) - 1 AS rank,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), components AS (
    SELECT vec_id, rank, unnest(vector) AS x, unnest(range(len(vector))) AS place,
        unnest(range(len(vector))) * 16 // len(vector) AS part
    FROM vectors
), book0 AS (
    SELECT rank AS entry, place, x AS centre FROM components WHERE rank < 64
), nearest0 AS ({_NEAREST_CENTROIDS_SQL.format(book="book0")}
), book1 AS ({_UPDATED_CENTROIDS_SQL.format(book="book0", nearest="nearest0")}
), nearest1 AS ({_NEAREST_CENTROIDS_SQL.format(book="book1")}
), book2 AS ({_UPDATED_CENTROIDS_SQL.format(book="book1", nearest="nearest1")}
), nearest2 AS ({_NEAREST_CENTROIDS_SQL.format(book="book2")}
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM nearest2 GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error, (
    SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place))
    FROM book2 JOIN (SELECT DISTINCT place, part FROM components) USING (place)
) AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
"""
