"""Term distribution divergence between the sources of a language, using cube partitioning.

Comparing all groups over all terms spans three axes: group x group x term. Each axis is partitioned
into blocks, as in 3D matrix multiplication (Agarwal et al., 1995). A *slice* holds one group's term
shares within one term block and is replicated to the cells that need it. Each task computes the
partial distances between a cell's two group blocks, and these are summed along the term axis. Task
size is therefore bounded by the block sizes, regardless of source size, number of sources or
vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from termloom.llm import arrays, texts
from termloom.operators.skew import (
    lookup_join,
    row_number_in,
    top_n_per_group,
    repartition_across_cores,
)
from termloom.sources.scratch import materialize

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "row_block", "column_block", "term_block"]
_COUNT_SCHEMA = (
    "lang STRING, source STRING, term STRING, count BIGINT, documents BIGINT"
)
_PAIR_SCHEMA = "lang STRING, source STRING, item STRING, value BIGINT"
_BLOCK_BYTES = 8 * 1024 * 1024

# Lowercases ASCII letters in UTF-8 text and replaces all other ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalpha() else " ")
    for code in range(256)
)


@dataclass(frozen=True)
class AuditConfig:
    """Comparison and partitioning settings. Block sizes do not affect the result.

    A language's vocabulary is the terms with a document frequency of at least ``min_documents``.
    A term's *share* in a group is its smoothed, scaled relative frequency:
    ``1 + floor(scale * (count + smoothing) / (total + smoothing * terms))``.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50
    groups_per_block: int = 16
    terms_per_block: int = 8192

    def __post_init__(self):
        if (
            min(self.smoothing, self.scale, self.groups_per_block, self.terms_per_block)
            < 1
        ):
            raise ValueError(
                "the smoothing, the scale and the block sizes must be positive"
            )

    def share(self, count: str, total: str) -> Column:
        """Compute a term's share, using exact decimals to avoid 64-bit overflow on common terms."""
        scaled = f"CAST({count} + {self.smoothing} AS DECIMAL(19)) * {self.scale}"
        return expr(
            f"1 + ({scaled}) DIV greatest({total} + {self.smoothing} * terms, 1)"
        )


@dataclass(frozen=True)
class TermProfiles:
    """Materialized per-group vocabulary term ``counts``, with the totals in ``groups``."""

    counts: DataFrame
    groups: DataFrame
    audit: AuditConfig

    def distances(self) -> DataFrame:
        """Compute pairwise L1 distances between the term shares of each language's sources.

        ``item`` is the other source and ``value`` is the distance. ``rank`` orders by descending
        distance, with ties broken by name.
        """
        other_block = explode(expr("sequence(0, group_blocks - 1)")).alias("other")
        cells = (
            self._slices()
            .select("*", other_block)
            .withColumns(
                {
                    "row_block": least("block", "other"),
                    "column_block": greatest("block", "other"),
                }
            )
        )
        partial = cells.groupBy(*_CELL_KEYS).applyInArrow(
            _partial_distances, _PAIR_SCHEMA
        )
        totals = partial.groupBy(*_GROUP_KEYS, "item").agg(
            F.sum("value").alias("value")
        )
        return totals.withColumn("rank", row_number_in(_GROUP_KEYS, _ranking_order()))

    def typical_terms(self) -> DataFrame:
        """Return each group's terms (``item``) whose share most exceeds the language-wide share."""
        excess = self.audit.share("count", "total") - self.audit.share(
            "lang_count", "lang_total"
        )
        terms = lookup_join(self.counts, self.groups, _GROUP_KEYS).select(
            *_GROUP_KEYS, col("term").alias("item"), excess.alias("value")
        )
        return top_n_per_group(
            terms.filter("value > 0"),
            _GROUP_KEYS,
            _ranking_order(),
            self.audit.top_terms,
            "rank",
        )

    def _slices(self) -> DataFrame:
        """Return one row per group and term block. Absent terms default to the ``floor`` share."""
        config = self.audit
        group_cols = self.groups.columns
        term_entries = lookup_join(self.counts, self.groups, _GROUP_KEYS).select(
            *group_cols,
            expr("pmod(xxhash64(term), term_blocks) AS term_block"),
            struct("term", config.share("count", "total").alias("share")).alias(
                "entry"
            ),
        )
        all_slices = self.groups.selectExpr(
            "*", "explode(sequence(0, term_blocks - 1)) AS term_block"
        )
        return (
            term_entries.unionByName(all_slices, allowMissingColumns=True)
            .groupBy(*group_cols, "term_block")
            .agg(collect_list("entry").alias("entries"))
            .withColumn("floor", config.share("0", "total"))
            .withColumn("block", expr("pmod(xxhash64(source), group_blocks)"))
        )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return distances (``part`` 'pair') and typical terms ('term') per ``lang`` and ``source``.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A null text, language or
    source is treated as empty, and long texts are not truncated. Groups without terms are still
    compared, and all distances are 0 in a language with an empty vocabulary. Rows are not
    deduplicated, and ties are broken by ``item``. Empty input returns no rows, and other columns,
    including IDs, are ignored.
    """
    profiles = profile_terms(docs, config)
    pairs = profiles.distances().withColumn("part", lit("pair"))
    terms = profiles.typical_terms().withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )


def profile_terms(docs: DataFrame, config: AuditConfig = AuditConfig()) -> TermProfiles:
    """Count each group's terms in a single pass, shuffling counts rather than texts."""
    rows = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    # Partitions of both windows hold at most one row per source in a language.
    term_window = Window.partitionBy("lang", "term")
    lang_window = Window.partitionBy("lang")
    counts = materialize(
        repartition_across_cores(rows)
        .mapInArrow(_count_terms, _COUNT_SCHEMA)
        .groupBy(*_GROUP_KEYS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select(
            "*",
            F.sum("count").over(term_window).alias("lang_count"),
            F.sum("documents").over(term_window).alias("lang_documents"),
            (F.min("source").over(term_window) == col("source")).alias("is_first"),
        )
        .filter(col("lang_documents") >= config.min_documents)
        .drop("documents", "lang_documents")
    )
    groups = materialize(
        counts.select(*_GROUP_KEYS, "count", "is_first")
        .union(rows.selectExpr(*_GROUP_KEYS, "0L", "false"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"), count_if("is_first").alias("firsts"))
        .select(
            *_GROUP_KEYS,
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("firsts").over(lang_window).alias("terms"),
            ceil(F.count("*").over(lang_window) / config.groups_per_block).alias(
                "group_blocks"
            ),
        )
        .selectExpr(
            "*", f"greatest(ceil(terms / {config.terms_per_block}), 1) AS term_blocks"
        )
    )
    return TermProfiles(counts, groups, config)


def _ranking_order() -> list[Column]:
    return [desc("value"), asc("item")]


def _extract_terms(block: pa.Array) -> texts.Words:
    _, offsets, data = pa.concat_arrays([block]).buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE))
    return texts.Words.of(
        pa.Array.from_buffers(block.type, len(block), [None, offsets, normalized])
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies by group and term for each block of texts."""
    for block in texts.blocks(batches, _BLOCK_BYTES):
        terms = _extract_terms(block["text"])
        term_ids, term_counts, lengths = arrays.distinct_in_rows(
            terms.ids, terms.lengths
        )
        langs, sources = (block[name].dictionary_encode() for name in _GROUP_KEYS)
        row_idx = arrays.owners(lengths)
        keys = {
            "lang": langs.indices.take(row_idx),
            "source": sources.indices.take(row_idx),
        }
        aggregated = (
            pa.table({**keys, "term": term_ids, "repeats": term_counts})
            .group_by([*_GROUP_KEYS, "term"], use_threads=False)
            .aggregate([("repeats", "sum"), ("repeats", "count")])
        )
        yield from pa.table(
            {
                "lang": langs.dictionary.take(aggregated["lang"]),
                "source": sources.dictionary.take(aggregated["source"]),
                "term": terms.vocabulary.take(aggregated["term"]),
                "count": aggregated["repeats_sum"],
                "documents": aggregated["repeats_count"],
            }
        ).to_batches()


def _partial_distances(cell: pa.Table) -> pa.Table:
    """Compute one cell's contribution to each pair's L1 distance, emitting both directions."""
    entries = pc.list_flatten(cell["entries"]).combine_chunks()
    terms = entries.field("term").dictionary_encode()
    default_shares = cell["floor"].to_numpy()
    blocks = cell["block"].to_numpy()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    row_idx = arrays.owners(pc.list_value_length(cell["entries"]).to_numpy())
    shares[row_idx, terms.indices.to_numpy()] = entries.field("share").to_numpy()

    # The first term block adds a baseline that treats the whole vocabulary as absent from both
    # groups. Each cell then subtracts the baseline for the terms it contains.
    metadata = cell.select([*_CELL_KEYS, "terms"]).slice(0, 1).to_pylist()[0]
    baseline_weight = (0 if metadata["term_block"] else metadata["terms"]) - len(
        terms.dictionary
    )
    on_diagonal = metadata["row_block"] == metadata["column_block"]
    pair_mask = np.triu(on_diagonal | (blocks[:, None] != blocks), 1)
    distances = baseline_weight * np.abs(default_shares[:, None] - default_shares)
    for group, mask in enumerate(pair_mask):
        distances[group, mask] += np.abs(shares[mask] - shares[group]).sum(axis=1)

    left_idx, right_idx = np.nonzero(pair_mask)
    pairs = cell.select(_GROUP_KEYS).take(np.concatenate([left_idx, right_idx]))
    pairs = pairs.append_column(
        "item", cell["source"].take(np.concatenate([right_idx, left_idx]))
    )
    return pairs.append_column("value", pa.array(np.tile(distances[pair_mask], 2)))
