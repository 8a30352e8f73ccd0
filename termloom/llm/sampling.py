"""Deterministic sampling by content hash, reproducible across reruns and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64


def fold(id_column: str, num_folds: int) -> Column:
    """Return CRC-32 of the id string modulo ``num_folds``, which other tools can reproduce."""
    return crc32(col(id_column).cast("string").cast("binary")) % num_folds


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def sample_at_most(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``sample_key``, a :func:`uniform` value.

    Pre-filtering prevents each task on a large table from returning ``max_rows`` rows of its own.
    """
    fraction = 1.25 * max_rows / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
