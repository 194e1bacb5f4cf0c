"""General-purpose string expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, substr, when

# Default blocklist for the word-filtering jobs.
BLOCKED_WORDS = ("a", "b", "c")


def extract_after_prefix(text: Column, prefix: str) -> Column:
    """Return the substring after ``prefix``, or null if the text does not start with it."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1)))


def words(text: Column) -> Column:
    """Lowercase the text and tokenize it on ASCII whitespace, preserving punctuation."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)
