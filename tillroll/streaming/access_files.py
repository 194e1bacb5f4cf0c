"""Ingests plain-text access logs into a table of log lines and a daily traffic report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.operators.requests import parse_lines
from tillroll.sinks.table import KeyedTable, Table
from tillroll.sources.tables import table_path
from tillroll.sources.text_logs import to_access_lines, stream_lines
from tillroll.streaming.job import StreamJob, written_unsorted

# Placeholder day for lines that cannot be parsed as a request.
UNREADABLE = "unreadable"

# Stored with each line to avoid reparsing it every time its day is recomputed.
TRAFFIC_FIELDS = ("day", "ip", "userid", "bytes", "reason")


class AccessFileIngest(StreamJob):
    """Ingests new access-log files and recomputes requests, visitors and bytes for the affected days.

    All lines go to ``<store>/access_lines.parquet``, so the store can be used as ``data_dir`` for the web reports.
    Malformed lines are also written to ``bad_lines``, with their source file and rejection reason.
    """

    reuses_batch = False

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.lines = Table(spark, table_path(self.store, "access_lines"), by_day="day")
        self.bad_lines = Table(spark, f"{self.store}/bad_lines")
        self.report = KeyedTable(spark, f"{self.store}/report", ["day"])

    def prepare(self, log_lines: DataFrame) -> DataFrame:
        return log_lines

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The report counts every line and is written last, so a retry of this batch starts from the same id.
        first_id = (
            self.report.exists()
            and self.report.read().agg(F.sum("line_count")).first()[0]
            or 0
        )
        with written_unsorted(self.lines, batch.sparkSession) as table:
            # One-time schema migration for tables written without the traffic fields.
            if table.exists() and "reason" not in table.columns():
                table.replace(
                    _to_stored_lines(
                        table.read().withColumn("file", lit(None).cast("string"))
                    )
                )
            table.append(_to_stored_lines(to_access_lines(batch, first_id)), batch_id)
        changed_day_lines = self.lines.read(
            self.lines.days_changed_after(self.report.last_batch())
        )
        # Predicate pushdown uses Parquet statistics to skip valid lines and lines from earlier batches.
        bad_lines = changed_day_lines.filter(
            isnotnull("reason") & (col("line_id") >= first_id)
        )
        self.bad_lines.append(
            bad_lines.select("line_id", "log_line", "file", "reason"), batch_id
        )
        self.report.upsert(
            compute_daily_traffic(changed_day_lines, parsed=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.report.read()

    def compact(self) -> None:
        with written_unsorted(self.lines, self.spark) as table:
            table.compact()
        super().compact()


def _to_stored_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed traffic fields to each line, keeping ``file`` only for malformed lines."""
    source_file = when(isnotnull("reason"), col("file")).alias("file")
    return (
        parse_lines(lines)
        .fillna(UNREADABLE, "day")
        .select("line_id", "log_line", *TRAFFIC_FIELDS, source_file)
    )


def compute_daily_traffic(lines: DataFrame, parsed: bool = False) -> DataFrame:
    """Aggregate requests, exact distinct IPs and users, and bytes per day. Malformed lines only add to ``line_count``.

    If ``parsed`` is true, the lines must already have the ``TRAFFIC_FIELDS``, and their raw text is not read.
    """
    ip, user_id, num_bytes = (
        when(isnull("reason"), col(name)) for name in ("ip", "userid", "bytes")
    )
    return (
        (lines if parsed else parse_lines(lines.select("log_line")))
        .groupBy(coalesce("day", lit(UNREADABLE)).alias("day"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(ip).alias("addresses"),
            count_distinct(user_id).alias("users"),
            coalesce(F.sum(num_bytes), lit(0)).alias("bytes"),
        )
    )


def ingest_access_files(
    spark: SparkSession, folder: str, store: str
) -> AccessFileIngest:
    """Ingest the log files under ``folder`` that have not yet been loaded into ``store``, then stop."""
    return AccessFileIngest(spark, store).catch_up(stream_lines(spark, folder))
