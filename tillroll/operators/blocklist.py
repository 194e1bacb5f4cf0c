"""Flag rows whose user ID or IP address is on the manually maintained blocklist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillroll.functions.records import is_non_empty
from tillroll.operators.lookup import LookupTable


class Blocklist:
    """A snapshot of the blocklist entries of one ``kind`` (``userid`` or ``ip``); later edits are not picked up.

    Matching is exact. Null, empty and duplicate entries are ignored.
    """

    def __init__(self, entries: DataFrame, kind: str):
        self.kind = kind
        valid_entries = entries.filter(
            (col("entry_kind") == kind) & is_non_empty("entry_text")
        )
        self._listed = LookupTable(
            valid_entries.select(
                col("entry_text").alias(kind), lit(True).alias("blocked")
            ).distinct()
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``blocked`` flag, joining on the column named by ``kind``. Blocked rows are kept for counting."""
        return self._listed.join(df, [self.kind], "left").withColumn(
            "blocked", isnotnull("blocked")
        )
