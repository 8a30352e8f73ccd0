"""A Bloom filter built from column expressions, used to drop unmatched rows before a shuffle.

The filter is split into blocks of eight 64-bit words (Putze et al., "Cache-, Hash- and Space-
Efficient Bloom Filters", 2007). Each key hashes to one block and sets one bit in each of its words,
so the filter is built with a ``bit_or`` aggregate and probed with one broadcast join, all in
generated code. Spark only injects its own runtime filter when the small side of a join has a
selective predicate and is at most a few megabytes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from termloom.sources.scratch import materialize

_WORDS_PER_BLOCK = 8

# This load factor gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32

# Caps the broadcast bit array at 32 MiB. The false positive rate rises beyond 16 million keys.
_MAX_BLOCKS = 2**19


class BloomFilter:
    """A Bloom filter over the ``keys`` columns of ``table``, sized for ``capacity`` keys."""

    def __init__(self, table: DataFrame, keys: Sequence[str], capacity: int):
        self._types = {key: table.schema[key].dataType for key in keys}
        target_blocks = max(capacity / _KEYS_PER_BLOCK, 2)
        self._size = min(2 ** math.ceil(math.log2(target_blocks)), _MAX_BLOCKS)
        words = (
            expr(f"bit_or({_bit_mask_sql(i)}) AS _word{i}")
            for i in range(_WORDS_PER_BLOCK)
        )
        self._blocks = materialize(self._hashed(table).groupBy("_block").agg(*words))

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column that is true for every matching key and for a few false positives.

        Keys that contain a null never match. The input is not shuffled and may be streaming.
        """
        predicates = [f"`{key}` IS NOT NULL" for key in self._types]
        predicates += [
            f"(_word{i} & {_bit_mask_sql(i)}) != 0" for i in range(_WORDS_PER_BLOCK)
        ]
        might_contain = expr(f"coalesce({' AND '.join(predicates)}, false)").alias(name)
        joined_df = self._hashed(df).join(broadcast(self._blocks), "_block", "left")
        return joined_df.select(*df.columns, might_contain)

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Cast first, since equal numbers of different types can hash differently.
        key_hash = xxhash64(
            *(col(name).try_cast(dtype) for name, dtype in self._types.items())
        )
        return df.withColumn("_hash", key_hash).selectExpr(
            "*", f"_hash & {self._size - 1} AS _block", "xxhash64(_hash) AS _bits"
        )


def _bit_mask_sql(word_idx: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_idx}) & 63))"
