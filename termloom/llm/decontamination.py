"""Benchmark contamination detection in training documents by winnowing, in pure Spark SQL.

Every word n-gram is hashed, and each sliding window selects the n-gram with the minimum hash as its
fingerprint (Schleimer et al., "Winnowing", 2003). The selection depends only on the window's words,
so a document and a benchmark item that share a window share its fingerprint, at the same offset.

Documents are scanned once and never shuffled. A Bloom filter of the benchmark's fingerprints prunes
the documents' fingerprints, and only the few candidates are materialized, with their context words.
These are joined to the benchmark's fingerprints. Each seed match is extended to the windows that
selected it, which are verified by exact match, and overlapping windows are merged into spans. There
are no false negatives or false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from termloom.operators.bloom import BloomFilter
from termloom.operators.skew import lookup_join, repartition_across_cores
from termloom.sources.measures import get_write_metrics, row_count
from termloom.sources.scratch import materialize

# Digits, lowercase letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# An n-gram's rank is its hash with its position in the low bits, so the minimum gives the argmin.
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Window and n-gram sizes for winnowing.

    Every shared sequence of ``window_words`` words is detected, using fingerprints of
    ``gram_words`` words. Shorter n-grams produce fewer fingerprints but more false candidates.
    """

    window_words: int = 10
    gram_words: int = 5

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "a gram needs at least one word and must fit into a window"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find the words in each row of ``docs`` that match a window of a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than a window is treated as a single window. The output has ``doc_id``, ``n_words``, the number
    of matched words (``n_hit``), their ``spans`` (zero-based word offsets, end exclusive) and the
    sorted ``item_ids`` of the matching items.

    Null or empty texts have no words, and long texts are not truncated. Each input row produces one
    output row, including duplicates and rows with a null ID. All items that share a window are
    listed, with IDs deduplicated. An item with a null ID matches words but is not listed. An empty
    benchmark matches nothing, empty input returns no rows, and other columns are ignored.
    """
    word_counts, matches = _scan_documents(docs, benchmark, config)
    return lookup_join(word_counts, matches, ["doc"], "left").selectExpr(
        "doc.doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    _, matches = _scan_documents(docs, benchmark, config)
    keyed_docs = docs.select(_document_key(), struct("*").alias("row"))
    joined = lookup_join(
        keyed_docs, materialize(matches.select("doc", "n_hit")), ["doc"], "left"
    )
    return joined.filter("n_hit IS NULL").select("row.*")


def winnow(texts: DataFrame, window_sizes: Sequence[int], gram_words: int) -> DataFrame:
    """Explode each row of ``words`` into one row per ``fingerprint``.

    ``place`` is the fingerprint's word offset and ``reach`` is the size of the windows that
    selected it. An extra sentinel row, with nulls in these three columns, represents each text.
    """
    selection_exprs = ["array(NULL)"]
    fingerprint_cases = []
    for window_size in window_sizes:
        ngram_size = min(gram_words, window_size)
        ranks_col = f"_ranks{window_size}"
        rank_expr = (
            f"(xxhash64({_run('words', 'i', ngram_size)}) & ~{_POSITION_MASK}L) | i"
        )
        argmin_expr = f"least({_run(ranks_col, 'i', window_size - ngram_size + 1)}, NULL) & {_POSITION_MASK}"
        texts = texts.withColumn(
            ranks_col, expr(_sliding_window_sql("words", ngram_size, rank_expr))
        )
        positions_expr = f"array_distinct({_sliding_window_sql(ranks_col, window_size - ngram_size + 1, argmin_expr)})"
        selection_exprs.append(
            f"transform({positions_expr}, i -> struct(int(i) AS place, {window_size} AS reach))"
        )
        fingerprint_cases.append(
            f"WHEN {window_size} THEN xxhash64(reach, {_run('words', 'place', ngram_size)})"
        )
    passthrough_cols = [
        column for column in texts.columns if not column.startswith("_ranks")
    ]
    # A non-outer explode would add a filter that evaluates _picks a second time.
    return (
        texts.selectExpr(
            *passthrough_cols, f"concat({', '.join(selection_exprs)}) AS _picks"
        )
        .selectExpr(*passthrough_cols, "inline_outer(_picks)")
        .selectExpr("*", f"CASE reach {' '.join(fingerprint_cases)} END AS fingerprint")
    )


def _sliding_window_sql(array_col: str, width: int, body: str) -> str:
    """Build SQL that maps ``body`` over the start index ``i`` of each ``width``-element window."""
    starts = f"slice({array_col}, 1, greatest(size({array_col}) - {width - 1}, 0))"
    return f"transform({starts}, (value, i) -> {body})"


def _run(array_col: str, start: str, length: int) -> str:
    return ", ".join(f"{array_col}[{start} + {offset}]" for offset in range(length))


def _words() -> Column:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _document_key() -> Column:
    """Build a composite key that distinguishes texts with duplicate or null IDs."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("doc")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc`` key and ``n_words``, and the materialized matches per ``doc``."""
    windows = _item_windows(benchmark, config.window_words)
    window_sizes = sorted(get_write_metrics(windows)["reaches"]) or [
        config.window_words
    ]
    passages = materialize(windows.select("passage", "reach").distinct())
    tokenized_passages = passages.selectExpr(
        "reach AS own", "split(passage, ' ') AS words"
    )
    # A fingerprint has few distinct (offset, length) pairs, however many windows selected it.
    fingerprint_index = materialize(
        winnow(tokenized_passages, window_sizes, config.gram_words)
        .filter("reach = own")
        .groupBy("fingerprint")
        .agg(
            expr(
                "collect_set(struct(place AS before, size(words) AS length)) AS shapes"
            )
        ),
        lead=F.max(array_max("shapes.before")),
    )

    texts = repartition_across_cores(docs.select("doc_id", "text")).select(
        _document_key(), _words()
    )
    bloom_filter = BloomFilter(
        fingerprint_index, ["fingerprint"], row_count(fingerprint_index)
    )
    max_offset = get_write_metrics(fingerprint_index)["lead"] or 0
    context_expr = f"slice(words, first + 1, {max_offset + config.window_words})"
    scanned = materialize(
        bloom_filter.flag(winnow(texts, window_sizes, config.gram_words), "likely")
        .filter("likely OR place IS NULL")
        .selectExpr("*", f"place - least(place, {max_offset}) AS first")
        .selectExpr(
            "doc",
            "size(words) n_words",
            "fingerprint",
            "place",
            "first",
            f"{context_expr} near",
        )
    )
    occurrences = _verify_seed_matches(
        scanned.filter("place IS NOT NULL"), fingerprint_index, passages
    )
    matches = _merge_spans(occurrences).join(
        _collect_item_ids(occurrences, windows), "doc"
    )
    return scanned.filter("place IS NULL").select("doc", "n_words"), materialize(
        matches
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows, one ``passage`` per row.

    ``reach`` is a winnowing window size guaranteed to detect the passage. For short items it is
    rounded down to a power of two, since each distinct size costs another pass over every text.
    """
    window_size_expr = (
        f"if(length = {window_words}, length, shiftleft(1, length(bin(length)) - 1))"
    )
    windows = (
        benchmark.select("item_id", _words())
        .filter("size(words) > 0")
        .selectExpr("*", f"least(size(words), {window_words}) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr(
            "item_id",
            "array_join(slice(words, start, length), ' ') AS passage",
            f"{window_size_expr} reach",
        )
    )
    return materialize(windows.distinct(), reaches=collect_set("reach"))


def _verify_seed_matches(
    seeds: DataFrame, fingerprint_index: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return the windows around each shared fingerprint that exactly match an item's ``passage``.

    Joining on the passage text avoids fan-out when many items share a phrase.
    """
    passage_expr = "array_join(slice(near, start - first + 1, length), ' ') AS passage"
    candidates = (
        lookup_join(seeds, fingerprint_index, ["fingerprint"])
        .selectExpr("*", "inline(shapes)")
        .selectExpr("*", "place - before AS start")
        .filter("start >= 0 AND start + length <= n_words")
        .selectExpr("doc", "start", "start + length AS end", passage_expr)
    )
    return materialize(
        lookup_join(candidates, passages, ["passage"]).drop("reach").distinct()
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into spans."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
        )
    )


def _collect_item_ids(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    matches = lookup_join(
        occurrences.select("doc", "passage").distinct(), windows, ["passage"]
    )
    return matches.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
