"""Strict parsing of delimited lines, numbers, dates and JSON. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_csv,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from termloom.functions.text import empty_to_null, strip

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_fields(line: Column) -> Column:
    """Split a line on unquoted pipes. Every double quote toggles quoting and is removed.

    The fields still need :func:`clean_field`.
    """
    field_pattern = lit(r'\|((?:[^|"]++|"[^"]*+"?)*+)')
    quoted = regexp_extract_all(concat(lit("|"), line), field_pattern, 1)
    unquoted = transform(quoted, lambda field: replace(field, lit('"')))
    return when(line.contains('"'), unquoted).otherwise(split(line, r"\|"))


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields with CSV quoting, keeping escaped and stray quotes."""
    names = [f"field_{i}" for i in range(num_fields)]
    options = {
        "sep": "|",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    }
    row = from_csv(line, ", ".join(f"{name} STRING" for name in names), options)
    return array(*(row[name] for name in names))


def clean_field(field: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return empty_to_null(strip(field))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Values that overflow ``sql_type`` yield null."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(sql_type))


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd or yyyyMMdd format."""
    pattern = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$1-$3-$4").try_cast("date")
    )


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse exactly one well-formed JSON value with the given schema.

    On its own, ``from_json`` ignores trailing content, returns partial results for truncated input
    and accepts a single object as an array. Wrapping the text in an envelope that must be parsed
    to the end rules out all three. The input could close an envelope itself and continue, so two
    are used, an array and an object. Only a single value is well-formed in both.
    """
    object_json = concat(lit('{"value":'), text, lit(',"complete":true}'))
    is_valid_in_object = from_json(object_json, "complete BOOLEAN", _STRICT_JSON)[
        "complete"
    ]
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"complete":true}')),
        f"values ARRAY<{schema}>, complete BOOLEAN",
        _STRICT_JSON,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        return when(
            parsed["complete"] & (size(values) == 1) & is_valid_in_object, values[0]
        )

    # Bind the envelope to a lambda variable so it is parsed once for all three field accesses.
    return transform(array(envelope), unwrap)[0]


def parse_json_records(text: Column | str, fields: str) -> Column:
    """Parse a well-formed JSON array into structs. Non-object elements have only null fields."""
    record_schema = f"STRUCT<{fields}>"
    # Blank out string literals: read as STRING, an object and a string containing one look alike.
    masked_json = regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', '""')
    parsed_elements = zip_with(
        parse_json(text, "ARRAY<STRING>"),
        from_json(masked_json, "ARRAY<STRING>"),
        lambda element, masked: when(
            masked.startswith("{"), from_json(element, record_schema)
        ),
    )
    return coalesce(parse_json(text, f"ARRAY<{record_schema}>"), parsed_elements)
