"""Parse JSON objects while preserving their raw values. Single quotes and unquoted field names are allowed.

Nearly every message is serialized as a *plain* object: compact, flat and containing only strings with no escapes.
A fast path extracts its fields with string functions in about half the time of ``from_json``. All other messages
fall back to ``from_json``, which therefore handles all validation.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    when,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
}

# The range [#-z] covers digits, letters and most punctuation, but not double quotes, braces or control characters.
_PLAIN_FIELD = '"[#-z]*":"[#-z]*"'
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\}}\z"

# Numeric literals that Spark would reformat when parsing (1e2, 56.50, -0). Short decimals round-trip unchanged.
_LOSSY_NUMBER = (
    r"(?!-?\d{1,7}\.\d{0,2}[1-9][\s,}])"
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=[\s,}])"
)
_QUOTED_TEXT = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_NEXT_LOSSY_NUMBER = rf"""\G((?:{_QUOTED_TEXT}|[^"':]++|:(?!\s*+{_LOSSY_NUMBER}))*+:\s*+)({_LOSSY_NUMBER})"""

# Match an object or array. A regex cannot balance brackets, so the pattern is unrolled to a fixed depth.
_MAX_NESTING_DEPTH = 16
_NESTED_VALUE = reduce(
    lambda inner, _: rf"""[\[{{](?:{_QUOTED_TEXT}|[^"'\[\]{{}}]++|{inner})*+[\]}}]""",
    range(_MAX_NESTING_DEPTH),
    "(?!)",
)


def is_plain_object(text: Column) -> Column:
    """Check whether the text is a plain object that ``extract_plain_field`` can parse."""
    return text.rlike(_PLAIN_OBJECT) & ~text.contains("\\")


def extract_plain_field(text: Column, key: str) -> Column:
    """Return the last value for ``key`` in a plain object, or null if the key is missing."""
    # If the key is missing, the substring is the opening brace before the first quote.
    return nullif(
        substring_index(substring_index(text, f'"{key}":"', -1), '"', 1), lit("{")
    )


def quote_lossy_numbers(text: Column) -> Column:
    """Quote the numeric literals that ``from_json`` would otherwise reformat."""
    has_lossy_number = text.rlike(rf":\s*+(?=[-\d]){_LOSSY_NUMBER}")
    return when(
        has_lossy_number, regexp_replace(text, _NEXT_LOSSY_NUMBER, '$1"$2"')
    ).otherwise(text)


def preserve_nested_json(value: Column, text: Column, key: str) -> Column:
    """Return a top-level key's raw JSON if it is an object or array, otherwise its ``value`` from ``from_json``.

    Messages nested deeper than ``_MAX_NESTING_DEPTH`` keep Spark's serialization.
    """
    value_pattern = f"{_NESTED_VALUE}|{_QUOTED_TEXT}"
    field_pattern = (
        rf"""(?<=[{{,\s])(?:"{key}"|'{key}'|{key})\s*+:\s*+({value_pattern})"""
    )
    raw = regexp_extract(
        text, rf"""\A\s*+\{{(?:{field_pattern}|{value_pattern}|[^"'\[\]{{}}])*+\}}""", 1
    )
    return when(
        F.ascii(value).isin(ord("{"), ord("[")) & (F.ascii(raw) == F.ascii(value)), raw
    ).otherwise(value)


def parse_with_sentinel(text: Column, message: Column, object_schema: str) -> Column:
    """Parse the text as the first element of an array whose second element has a sentinel in its ``time`` field.

    ``from_json`` ignores trailing content after the first object. Reaching the sentinel proves there was none, which
    ``extract_single_object`` checks. The sentinel is a hash of the source ``message``, so it cannot occur in it.
    """
    wrapped = concat(lit("["), text, lit(',{"time":"'), md5(message), lit('"}]'))
    return from_json(wrapped, f"array<{object_schema}>", _JSON_OPTIONS)


def extract_single_object(items: Column, message: Column) -> Column:
    """Return the object from ``parse_with_sentinel``, or null unless the text was exactly one complete JSON object."""
    return when(
        size(items) == 2, when(get(items, 1)["time"] == md5(message), get(items, 0))
    )
