"""Text normalization, comparison and sort keys."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    expr,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Unicode whitespace and the byte order mark. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_non_empty_string(text: Column | str) -> Column:
    """Check whether the string is neither null nor empty."""
    return coalesce(octet_length(text) > 0, lit(False))


def contains_ignoring_case(text: Column | str, substring: Column | str) -> Column:
    return contains(lower(text), lower(substring))


def letter_runs(text: Column | str) -> Column:
    """Extract the distinct maximal sequences of Unicode letters."""
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))


def search_text(
    id_col: str = "concept_id",
    code_col: str = "concept_code",
    name_col: str = "concept_name",
) -> Column:
    """Build a concept's searchable text: its id, code and name, separated by spaces."""
    return expr(f"concat_ws(' ', string({id_col}), {code_col}, {name_col})")


def sql_literal(text: Column | str) -> Column:
    """Quote and escape the text as a standard SQL string literal."""
    return concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))


def fold_accents(text: Column | str) -> Column:
    """Lowercase, decompose and drop combining marks. Spark has no Unicode normalization."""

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return regexp_replace(decompose(lower(text)), r"\p{M}", "")


def natural_sort_key(text: Column | str) -> Column:
    """Build a case- and accent-insensitive sort key that orders digit sequences numerically.

    Each digit sequence is encoded as '0', its significant digit count and then those digits, so
    sequences of any length compare as numbers. Null sorts like an empty string.
    """

    def encode_token(token: Column) -> Column:
        digits = ltrim(token, lit("0"))
        numeric_key = concat(lpad(length(digits).cast("string"), 11, "0"), digits)
        return when(F.ascii(token).between(ord("0"), ord("9")), numeric_key).otherwise(
            token
        )

    tokens = regexp_extract_all(fold_accents(text), lit("[0-9]+|[^0-9]+"), 0)
    return concat_ws("", transform(tokens, encode_token))
