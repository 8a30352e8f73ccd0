"""Cutting batches of texts into blocks, words and characters inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Costly work is done once per distinct word of a block and then gathered by its number.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from termloom.llm.arrays import bounded_slices, reduce_rows

BLOCK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """The words of some texts: the distinct ones, each word's number among them, words per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.from_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_pieces(cls, pieces: pa.ListArray) -> "Words":
        """The non-empty pieces of texts that are already split."""
        flat = pieces.flatten()
        filled = pc.binary_length(flat).to_numpy() > 0
        encoded = (flat if filled.all() else flat.filter(filled)).dictionary_encode()
        lengths = reduce_rows(filled, pc.list_value_length(pieces).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of a value given for each distinct word."""
        return reduce_rows(per_word[self.ids], self.lengths)


def word_count(text: Column | str) -> Column:
    """The number of words. A null text has none."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def hash_texts(texts: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each text."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat code points of the texts, and how many each text has."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``size`` bytes of ``text``, which is never null and never cut."""
    # With one allocator for both, NumPy reuses the memory that Arrow frees and vice versa.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for rows in bounded_slices(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[rows]
    pa.default_memory_pool().release_unused()


def text_or_empty(text: Column | str) -> Column:
    """The text as a column named ``text``, empty in place of null."""
    return coalesce(text, lit("")).alias("text")


def map_texts(
    text: Column | str, compute: Callable[[pa.Array], pa.Array], sql_type: str
) -> Column:
    """A value per text, computed block by block. A null text counts as empty."""

    def by_block(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.concat_arrays([compute(block["text"]) for block in blocks([batch])])

    return arrow_udf(by_block, sql_type)(text_or_empty(text))
