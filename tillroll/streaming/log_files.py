"""Incremental loading of JSON-lines order log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from tillroll.operators.orders import order_details, parse_messages
from tillroll.sinks.table import Table
from tillroll.sources.text_logs import stream_lines
from tillroll.streaming.job import StreamJob


class LogFileIngest(StreamJob):
    """Appends valid lines to ``details`` by day, and invalid ones to ``bad_lines`` with their source file and a reason.

    The checkpoint tracks which files have been loaded, so each run processes only new files.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.details = Table(spark, f"{self.store}/details", by_day="day")
        self.bad_lines = Table(spark, f"{self.store}/bad_lines")

    def prepare(self, log_lines: DataFrame) -> DataFrame:
        parsed = parse_messages(log_lines, text_column="line")
        # Keep the raw text and source file only for invalid lines, to reduce the size of the cached batch.
        quarantine_columns = {
            name: when(isnotnull("reason"), col(name)) for name in ("file", "line")
        }
        return parsed.withColumns(quarantine_columns).drop("piece")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.bad_lines.append(
            batch.filter(isnotnull("reason")).select("file", "line", "reason"), batch_id
        )
        self.details.append(order_details(batch.filter(isnull("reason"))), batch_id)

    def result(self) -> DataFrame:
        return self.details.read()


def ingest_new_files(spark: SparkSession, log_dir: str, store: str) -> LogFileIngest:
    """Load the log files under ``log_dir`` that earlier runs with this ``store`` have not loaded."""
    return LogFileIngest(spark, store).catch_up(stream_lines(spark, log_dir))
