"""Finding and replacing spans of a text with built-in expressions, row by row.

A span is a struct with a ``start`` and an exclusive ``end`` in code points from 0. No step takes
time quadratic in the length of a text or in the number of its spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    floor,
    greatest,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

CONTEXT_CHARS = 40

# Without this mark, a decoder would swallow a U+FEFF that happens to begin a piece of text.
_UTF32_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, in logarithmically many passes."""

    def widen(partial: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            partial,
            lambda own, i: when(i < reach, own).otherwise(
                combine(partial[i - reach], own)
            ),
        )

    def scan(items: Column) -> Column:
        last_step = floor(log2(greatest(size(items), lit(1))))
        return aggregate(sequence(lit(0), last_step), items, widen)

    return let(values, scan)


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as spans, with their ``value`` and its surroundings.

    ``before`` and ``after`` reach up to :data:`CONTEXT_CHARS` far, but not into another match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, lambda earlier, own: earlier + own),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def if_any(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), if_any)


def reaches(spans: Column) -> Column:
    """For spans sorted by start: how far the text is covered before each, and after the last."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def replace(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """The text with placeholders for its spans, which are sorted by start.

    Spans that overlap are replaced together, by the placeholder of the first.
    """

    def rebuild(found: Column, covered: Column, wide: Column) -> Column:
        # With four bytes to a character, a piece is found without counting through the text.
        def piece(start: Column, end: Column) -> Column:
            part = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_MARK), part), "UTF-32")

        def lead_up(span: Column, i: Column) -> Column:
            replaced = concat(piece(covered[i], span["start"]), placeholder(span))
            return when(span["start"] >= covered[i], replaced)

        rest = piece(element_at(covered, -1), length(text))
        return concat_ws("", transform(found, lead_up), rest)

    def if_any(found: Column) -> Column:
        rebuilt = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda wide: let(
                reaches(found), lambda covered: rebuild(found, covered, wide)
            ),
        )
        return when(size(found) > 0, rebuilt).otherwise(text)

    return let(spans, if_any)
