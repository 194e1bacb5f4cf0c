"""Repair quarantined messages that can be parsed unambiguously and replay them into the daily metrics."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    isnotnull,
    isnull,
    lit,
    map_entries,
    translate,
    try_element_at,
    when,
)

from tillroll.functions.json_text import (
    parse_with_sentinel,
    extract_single_object,
    quote_lossy_numbers,
)
from tillroll.functions.records import JSON_NAMES, RECORD_COLUMNS, first_invalid_field
from tillroll.loads.checked import IncompleteLoadError
from tillroll.operators.columns import with_pushdown_barrier
from tillroll.operators.figures import aggregate_metrics_by
from tillroll.operators.orders import filter_valid_orders, parse_messages
from tillroll.session import materialize, new_scratch_path
from tillroll.sinks.table import SumTable, Table
from tillroll.sources.tables import read_table

_MESSAGE_COLUMNS = ["partition_id", "msg_offset", "msg_value"]


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Add the record fields, matching keys regardless of ASCII case, then trim ``fee`` and recompute ``reason``.

    Duplicate keys resolve to the last value. Messages that are not JSON objects keep their original reason.
    """
    payload = col("msg_value")
    parsed = with_pushdown_barrier(
        quarantined,
        items=parse_with_sentinel(
            quote_lossy_numbers(payload), payload, "map<string,string>"
        ),
    )
    objects = parsed.withColumn(
        "entries", map_entries(extract_single_object(col("items"), payload))
    )

    def get_last_value(key: str) -> Column:
        def matches_key(entry: Column) -> Column:
            return (
                translate(entry["key"], string.ascii_uppercase, string.ascii_lowercase)
                == key
            )

        return try_element_at(F.filter("entries", matches_key), lit(-1))["value"]

    records = objects.withColumns(
        {column: get_last_value(key) for column, key in JSON_NAMES.items()}
    )
    records = records.withColumn("fee", btrim("fee", lit(" \t\r\n")))
    reason = when(isnull("entries"), col("reason")).otherwise(first_invalid_field())
    return records.withColumn("reason", reason).drop("items", "entries")


class RepairedMetrics:
    """The daily metrics, quarantine and recovered message tables stored under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.figures = SumTable(spark, f"{target}/figures", ["day"])
        self.quarantine = Table(spark, f"{target}/quarantine")
        self.recovered = Table(spark, f"{target}/recovered")

    def load(self, messages: DataFrame) -> None:
        """Aggregate valid messages and quarantine invalid ones. Does nothing if the target is already loaded."""
        parsed = parse_messages(messages, ids=())
        self.quarantine.seed(
            parsed.filter(isnotnull("reason")).select(*_MESSAGE_COLUMNS, "reason")
        )
        self.figures.seed(_days(parsed, recovered=False))

    def replay(self) -> None:
        """Move repairable messages out of the quarantine and add them to the metrics.

        The quarantine's version is the batch id and is updated last, so retrying a failed replay is idempotent.
        """
        batch_id = self.quarantine.version()
        repaired = materialize(repair_messages(self.quarantine.read()))
        valid_records = repaired.filter(isnull("reason"))
        if self.recovered.exists() and valid_records.isEmpty():
            return
        self.recovered.append(
            valid_records.select(*_MESSAGE_COLUMNS, *RECORD_COLUMNS), batch_id
        )
        self.figures.append(_days(valid_records, recovered=True), batch_id)
        self.quarantine.replace(
            repaired.filter(isnotnull("reason")).select(*_MESSAGE_COLUMNS, "reason")
        )

    def check(self, expected_count: int) -> None:
        """Raise unless the valid, recovered and quarantined message counts sum to ``expected_count``."""
        valid_count = (
            self.figures.read().agg(F.sum(col("total") - col("recovered"))).first()[0]
            or 0
        )
        counts = {
            "good": valid_count,
            "recovered": self.recovered.read().count(),
            "bad": self.quarantine.read().count(),
        }
        if sum(counts.values()) != expected_count:
            raise IncompleteLoadError(
                f"{expected_count} messages came in, but the tables hold {counts}"
            )


def _days(records: DataFrame, recovered: bool) -> DataFrame:
    recovery_columns = {
        "recovered": col("total") * int(recovered),
        "recovered_fee": col("fee") * int(recovered),
    }
    return aggregate_metrics_by(filter_valid_orders(records), "day").withColumns(
        recovery_columns
    )


def quarantine_repair_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the topic, replay repairable messages, and return daily metrics with the recovered counts and fees."""
    tables = RepairedMetrics(
        spark, target or new_scratch_path(spark, "repaired-figures")
    )
    messages = read_table(spark, data_dir, "order_messages")
    tables.load(messages)
    tables.replay()
    tables.check(messages.count())
    return tables.figures.read()
