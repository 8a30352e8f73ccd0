"""Convert wildcard search terms to regular expressions and to literal segments for lookups."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrays_overlap,
    concat,
    concat_ws,
    contains,
    decode,
    flatten,
    forall,
    format_string,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

_NEVER_MATCH = "(?!)"

# Brackets are expanded left to right, as long as a term has at most this many expansions.
_MAX_EXPANSIONS = 256


class Syntax(StrEnum):
    """Which characters of a search term are wildcards."""

    LITERAL = "literal"
    """No wildcards."""
    SIMPLE = "simple"
    """``%`` matches any sequence of characters and ``_`` matches one character."""
    FULL = "full"
    """``SIMPLE`` plus ``[a-cx]`` and ``[^x]``. An unclosed or empty bracket matches nothing."""


# Regex pair for each syntax: (one wildcard token, one literal character).
_TOKEN_PATTERNS = {
    Syntax.LITERAL: (_NEVER_MATCH, "(?s:.)"),
    Syntax.SIMPLE: ("[%_]", "[^%_]"),
    Syntax.FULL: (r"[%_]|\[[^\]]*\]?", r"[^%_\[]"),
}


def extract_literal_segments(term: Column, syntax: Syntax) -> Column:
    """Split a term on wildcards and spaces into literal segments that every match must contain.

    Segments keep their adjacent spaces, which anchor them to the start or end of a word.
    """
    wildcard_pattern, _ = _TOKEN_PATTERNS[syntax]
    segments = split(
        replace(term, lit(" "), lit("  ")), f"{wildcard_pattern}|(?<= )(?= )"
    )
    return transform(
        segments, lambda segment: when(segment == " ", "").otherwise(segment)
    )


def expand_brackets(term: Column, syntax: Syntax) -> Column:
    """Expand ``term`` into bracket-free terms that together cover all of its matches.

    A bracket expands to each of its characters. It falls back to ``_`` if it is negated, too large
    or contains a special character, so wildcards and spaces line up across all expansions.
    """
    if syntax != Syntax.FULL:
        return array(term)

    def expand_token(token: Column) -> Column:
        cases = when(token.startswith("[^"), lit(["_"]))
        return cases.when(token.startswith("["), _bracket_characters(token)).otherwise(
            array(token)
        )

    def extend_prefixes(prefixes: Column, alternatives: Column) -> Column:
        exceeds_limit = size(prefixes) * size(alternatives) > _MAX_EXPANSIONS
        suffixes = when(exceeds_limit, lit(["_"])).otherwise(alternatives)
        return flatten(
            transform(
                suffixes,
                lambda suffix: transform(
                    prefixes, lambda prefix: concat(prefix, suffix)
                ),
            )
        )

    tokens = regexp_extract_all(term, lit(r"\[[^\]]*\]?|[^\[]+"), 0)
    expansions = aggregate(
        transform(tokens, expand_token),
        lit([""]).cast("array<string>"),
        extend_prefixes,
    )
    return when(term.contains("["), expansions).otherwise(array(term))


def can_match(term: Column, syntax: Syntax) -> Column:
    """Return false for a term with an unclosed or empty bracket."""
    wildcards = regexp_extract_all(term, lit(_TOKEN_PATTERNS[syntax][0]), 0)
    return forall(
        wildcards, lambda wildcard: wildcard.rlike(r"(?s)^(?:[%_]|\[\^?+.+\]\z)")
    )


def term_to_regex(term: Column, syntax: Syntax) -> Column:
    """Return a regex matching texts that contain the term, or null if it has no wildcard.

    The segments between ``%`` have fixed lengths, so each can commit to its leftmost match.
    Atomic groups enforce this and prevent catastrophic backtracking on terms with many ``%``.
    """
    wildcard_pattern, literal_pattern = _TOKEN_PATTERNS[syntax]

    def token_to_regex(token: Column) -> Column:
        cases = when(token == "%", ")(?>.*?").when(token == "_", ".")
        if syntax == Syntax.FULL:
            cases = cases.when(token.startswith("["), _bracket_to_regex(token))
        return cases.otherwise(_escape_regex(token))

    tokens = regexp_extract_all(term, lit(f"{wildcard_pattern}|{literal_pattern}+"), 0)
    body = concat_ws("", transform(tokens, token_to_regex))
    return when(term.rlike(wildcard_pattern), format_string("(?s)^(?>.*?%s)", body))


def contains_term(text: Column, term: Column, pattern: Column) -> Column:
    """Check whether ``text`` contains the term, given its pattern from :func:`term_to_regex`."""
    return when(pattern.isNull(), contains(text, term)).otherwise(rlike(text, pattern))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _bracket_items(bracket: Column) -> Column:
    """Extract the single characters and ranges from a bracket expression."""
    body = regexp_extract(bracket, r"(?s)^\[\^?+(.+)\]\z", 1)
    return regexp_extract_all(body, lit("(?s).-.|."), 0)


def _bracket_characters(bracket: Column) -> Column:
    """List a bracket's characters, or just ``_`` if too many or any is a space or wildcard."""

    def decode_code_point(code_point: Column) -> Column:
        return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    def expand_range(item: Column) -> Column:
        low = F.ascii(item)
        high = F.ascii(item.substr(-1, 1))
        is_expandable = (high - low < _MAX_EXPANSIONS) & (high < 0xD800)
        return (
            when(low == high, array(item.substr(1, 1)))
            .when(low > high, array())
            .when(is_expandable, transform(sequence(low, high), decode_code_point))
            .otherwise(lit(["_"]))
        )

    def collapse_if_special(chars: Column) -> Column:
        return when(arrays_overlap(chars, lit([*" %_["])), lit(["_"])).otherwise(chars)

    char_arrays = transform(_bracket_items(bracket), expand_range)
    return aggregate(
        char_arrays, array().cast("array<string>"), array_union, collapse_if_special
    )


def _bracket_to_regex(bracket: Column) -> Column:
    def range_to_regex(item: Column) -> Column:
        low, high = item.substr(1, 1), item.substr(-1, 1)
        char_class = format_string("[%s-%s]", _escape_regex(low), _escape_regex(high))
        return when(low <= high, char_class).otherwise(_NEVER_MATCH)

    alternatives = concat_ws("|", transform(_bracket_items(bracket), range_to_regex))
    lookahead = when(bracket.startswith("[^"), "!").otherwise("=")
    return when(alternatives == "", _NEVER_MATCH).otherwise(
        format_string("(?%s%s).", lookahead, alternatives)
    )
