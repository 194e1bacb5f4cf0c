"""Daily report jobs: load archive metrics into a database, and upsert final metrics over provisional ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillroll.loads.checked import load_order_details
from tillroll.operators.figures import (
    METRIC_COLUMNS,
    aggregate_metrics_by,
    with_paid_ratio,
)
from tillroll.session import new_scratch_path
from tillroll.sinks.database import Database, open_database
from tillroll.sinks.table import KeyedTable
from tillroll.sources.shop import read_archive_orders, read_topic_orders
from tillroll.sources.tables import read_table

REPORT_TABLE = "daily_order_report"

PROVISIONAL_SOURCE = "topic"
FINAL_SOURCE = "archive"


def compute_daily_metrics(details: DataFrame) -> DataFrame:
    """Compute the daily metrics and paid ratio from an order detail table."""
    orders = details.withColumn(
        "paid_amount", when(col("paid"), col("fee")).otherwise(0)
    )
    return with_paid_ratio(aggregate_metrics_by(orders, "day"))


def publish_daily_report(
    archive: DataFrame, target: str, database: Database, table: str = REPORT_TABLE
) -> DataFrame:
    """Load the archive into validated tables under ``target`` and write their daily metrics to the database."""
    details = load_order_details(archive, target).good
    # Databases count a character outside the Basic Multilingual Plane as two towards the VARCHAR length.
    database.replace(
        table, compute_daily_metrics(details), column_types="day VARCHAR(16)"
    )
    return database.read(archive.sparkSession, table)


class DailyReport:
    """Daily metrics table in which final rows from the archive replace provisional rows from the topic."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = KeyedTable(spark, path, ["day"])

    def write_provisional(self, orders: DataFrame) -> None:
        """Upsert provisional metrics for the days that are not final yet."""
        report_rows = _build_report_rows(orders, PROVISIONAL_SOURCE)
        if self._days.exists():
            report_rows = report_rows.join(
                self.read().filter(col("source") == FINAL_SOURCE), "day", "left_anti"
            )
        self._days.upsert(report_rows)

    def write_final(self, orders: DataFrame) -> None:
        """Upsert final metrics for complete days. On failure, readers still see the previous version."""
        self._days.upsert(_build_report_rows(orders, FINAL_SOURCE))

    def read(self) -> DataFrame:
        return self._days.read()


def _build_report_rows(orders: DataFrame, source: str) -> DataFrame:
    return aggregate_metrics_by(orders, "day").select(
        "day", lit(source).alias("source"), *METRIC_COLUMNS
    )


def batch_order_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the batch pipeline end to end and return the daily report from the session's database.

    Without a ``target`` this is a trial run: it keeps no files and does not overwrite the production report table.
    """
    table = REPORT_TABLE if target else f"{REPORT_TABLE}_trial"
    target = target or new_scratch_path(spark, "order-report")
    archive = read_table(spark, data_dir, "order_archive")
    return publish_daily_report(archive, target, open_database(spark, target), table)


def daily_report_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the archive's final metrics over the topic's provisional metrics and return the report."""
    report = DailyReport(spark, target or new_scratch_path(spark, "daily-report"))
    report.write_provisional(read_topic_orders(spark, data_dir))
    report.write_final(read_archive_orders(spark, data_dir))
    return report.read()
