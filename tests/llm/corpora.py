"""Small synthetic corpora and edge case rows that every operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LONG_TEXT = " ".join(f"w{i % 4999}x{i % 7}" for i in range(40_000))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, LONG_TEXT),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "a row without an id"),
    (9007, "ÄÖ 😀 a\u00a0b\x1cc \x00 İ"),
]

# Names that operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row size key draw score spans part block rank node label digest length copies target"
    " weight extra held_out stays origin_id candidates serial"
).split()


def table(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding rows shorter than the schema with nulls."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall("[^\x20\x09-\x0d]+", lowered)


def prose(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate sentences of random words with occasional line breaks."""
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def brute_force_components(
    rows: list[tuple], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest id in each row's connected component by testing all index pairs."""
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids = [
        (label, row[0])
        for label, row in zip(labels, rows, strict=True)
        if row[0] is not None
    ]
    return [
        min((i for label, i in ids if label == component), default=None)
        for component in labels
    ]
