"""Validated loads that route every input row to exactly one of two tables: the target table or the quarantine."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillroll.functions.records import first_invalid_field
from tillroll.operators.orders import order_details, parse_messages
from tillroll.operators.requests import parse_lines
from tillroll.session import new_scratch_path
from tillroll.sinks.table import Table
from tillroll.sources.tables import read_table
from tillroll.sources.text_logs import to_access_lines, read_lines

log = logging.getLogger(__name__)

REQUEST_COLUMNS = (
    "line_id day request_time ip userid method path status bytes referer agent".split()
)


class IncompleteLoadError(Exception):
    """Raised when the written row counts do not reconcile with the input."""


@dataclass(frozen=True)
class LoadResult:
    """Both output tables as read back, with the valid row count and the quarantined row counts by reason."""

    good: DataFrame
    quarantine: DataFrame
    loaded: int
    reasons: dict[str, int]


def load_messages(messages: DataFrame, target: str) -> LoadResult:
    """Validate order messages and write them unchanged to ``<target>/messages`` or ``<target>/quarantine``."""
    table = Table(messages.sparkSession, f"{target}/messages")
    return _load_and_verify(
        messages,
        parse_messages(messages, ids=()),
        lambda df: df.select(messages.columns),
        table,
        target,
    )


def load_order_details(archive: DataFrame, target: str) -> LoadResult:
    """Load archived orders into ``<target>/details`` (typed, partitioned by day) and ``<target>/quarantine``."""
    table = Table(archive.sparkSession, f"{target}/details", by_day="day")
    return _load_and_verify(
        archive,
        archive.withColumn("reason", first_invalid_field()),
        order_details,
        table,
        target,
    )


def load_requests(lines: DataFrame, target: str) -> LoadResult:
    """Load access-log lines into ``<target>/requests`` (typed, partitioned by day) and ``<target>/quarantine``."""
    table = Table(lines.sparkSession, f"{target}/requests", by_day="day")
    return _load_and_verify(
        lines, parse_lines(lines), lambda df: df.select(REQUEST_COLUMNS), table, target
    )


def _load_and_verify(
    source: DataFrame,
    validated: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    target: str,
) -> LoadResult:
    """Overwrite both tables from ``validated`` (the source rows plus a ``reason`` column) and reconcile row counts.

    The source is scanned once per table to avoid storing an intermediate copy.
    """
    quarantine = Table(source.sparkSession, f"{target}/quarantine")
    quarantine.replace(
        validated.filter(isnotnull("reason")).select(*source.columns, "reason")
    )
    table.replace(transform(validated.filter(isnull("reason"))))
    valid_df = table.read()
    invalid_df = quarantine.read()
    result = LoadResult(
        valid_df,
        invalid_df,
        valid_df.count(),
        dict(invalid_df.groupBy("reason").count().collect()),
    )
    log.info(
        "%s: loaded %d rows, quarantined %s", table.path, result.loaded, result.reasons
    )
    if result.loaded + sum(result.reasons.values()) != (expected := source.count()):
        raise IncompleteLoadError(
            f"{expected} rows came in, but {result.loaded} were loaded and {result.reasons} quarantined"
        )
    return result


def order_message_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the messages that no counter job can process, each with its first rejection reason, for repair."""
    result = load_messages(
        read_table(spark, data_dir, "order_messages"),
        target or new_scratch_path(spark, "messages"),
    )
    return result.quarantine.select("partition_id", "msg_offset", "msg_value", "reason")


def access_log_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    plain_text: bool = False,
) -> DataFrame:
    """Load the full access log and return the typed request table.

    If ``plain_text`` is true, ``data_dir`` contains the raw log files.
    """
    lines = (
        to_access_lines(read_lines(spark, data_dir))
        if plain_text
        else read_table(spark, data_dir, "access_lines")
    )
    return load_requests(lines, target or new_scratch_path(spark, "requests")).good
