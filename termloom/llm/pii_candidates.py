"""PII span extraction: strict base patterns, loose candidate patterns and candidate features.

Lookbehinds and possessive quantifiers keep every pattern linear-time on long runs of characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
)

from termloom.llm.spans import find_spans, let

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

# Context keywords that indicate each kind of PII, followed by those that indicate non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "key", "apikey", "password", "bearer"),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "part",
        "sku",
        "isbn",
        "doi",
        "ref",
        "ticket",
    ),
    *("version", "build", "commit", "checksum", "sha", "timestamp", "total"),
)

_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOCAL = r"[\p{L}0-9._%+-]"
_LABEL = r"[\p{L}0-9-]++"
_CANDIDATE_PATTERNS = {
    "email": rf"(?i)(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    "ip": r"(?<![\w:])(?:\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"
    r"|(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4})(?!\w)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    "phone": r"[+(]?(?<!\d)\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)",
    "ssn": r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    "secret": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}",
}

# Format features: the match count of each pattern within a candidate.
_FORMAT_PATTERNS = (
    *(r"(?s).", r"\d", r"\d+", r"\p{Lu}", r"\p{Ll}", "[g-zG-Z]", r"\d\p{L}|\p{L}\d"),
    *(" ", r"\.", "-", ":", "::", "/", "_", "@", r"[\[({]", r"(?i)\bdot\b"),
    *(r"^\+", "^0", r"^(19|20)\d\d\b|\b(19|20)\d\d$", r"\.\p{L}{2,}$", "^[a-z]{2,4}_"),
    *(
        r"\b\d\b",
        r"\b\d{2}\b",
        r"\b\d{3}\b",
        r"\b\d{4}\b",
        r"\b(25[6-9]|2[6-9]\d|[3-9]\d\d)\b",
    ),
)
# Context features: whether the text before or after a candidate matches each pattern.
_LEFT_CONTEXT_PATTERNS = (r"[\p{L}_]\z", r"\d[.,/-]\z", r"[=:] ?[\"']?\z", r"[$€£] ?\z")
_RIGHT_CONTEXT_PATTERNS = (r"^[\p{L}_]", r"^[.,:/-]\d")


def base_spans(text: Column) -> Column:
    """Return the base pattern matches that pass validation. ``kind`` is an index into ``KINDS``."""

    def find_by_kind(kind: str) -> Column:
        valid = F.filter(
            find_spans(text, _BASE_PATTERNS[kind]),
            lambda m: _is_valid(kind, m["value"]),
        )
        return transform(valid, lambda match: _make_span(kind, match))

    return concat(*map(find_by_kind, BASE_KINDS))


def candidate_spans(text: Column) -> Column:
    """Return all candidate spans, which may overlap, with their ``kind`` and ``features``."""

    def find_by_kind(kind: str) -> Column:
        return transform(
            find_spans(text, _CANDIDATE_PATTERNS[kind]),
            lambda match: struct(
                _make_span(kind, match).alias("span"),
                match.alias("match"),
                _has_preceding_cue(match["before"], CUES[kind]).alias("announced"),
            ),
        )

    def add_features(candidate: Column) -> Column:
        span = candidate["span"]
        match = candidate["match"]
        flags = [
            *(span["kind"] == kind_index for kind_index in range(len(KINDS))),
            candidate["announced"],
            _has_preceding_cue(match["before"], NON_PII_CUES),
            *map(match["before"].rlike, _LEFT_CONTEXT_PATTERNS),
            *map(match["after"].rlike, _RIGHT_CONTEXT_PATTERNS),
        ]
        counts = [
            regexp_count(match["value"], lit(pattern)) for pattern in _FORMAT_PATTERNS
        ]
        return span.withField(
            "features", array(*(flag.cast("int") for flag in flags), *counts)
        )

    return transform(concat(*map(find_by_kind, KINDS)), add_features)


def _make_span(kind: str, match: Column) -> Column:
    """Build a span struct that sorts by start, then by kind."""
    kind_index = lit(KINDS.index(kind))
    return struct(
        match["start"].alias("start"),
        kind_index.alias("kind"),
        match["end"].alias("end"),
    )


def _has_preceding_cue(left_context: Column, cues: tuple[str, ...]) -> Column:
    """Check whether a cue appears in the last three words of ``left_context``."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?: \p{{L}}+){{0,2}}\W{{0,5}}\z"
    )


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_extract_all(value, lit("[0-9]"), 0)
    if kind == "ip":
        return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")
    if kind == "card":
        return let(
            digits,
            lambda card_digits: size(card_digits).between(12, 19)
            & _passes_luhn(card_digits),
        )
    if kind == "phone":
        return size(digits).between(9, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    weighted = transform(reverse(digits), weight_digit)
    return aggregate(weighted, lit(0), lambda total, value: total + value) % 10 == 0
