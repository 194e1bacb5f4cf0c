"""Counter jobs that aggregate each micro-batch of the order topic into stored running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, desc, lit

from tillroll.functions.moments import DAY_CHARS
from tillroll.operators.counters import (
    COUNTER_KEYS,
    PLAIN_PREFIX,
    build_hash_counters,
    build_plain_counters,
)
from tillroll.operators.figures import aggregate_metrics_by, sum_columns
from tillroll.operators.orders import with_order_columns
from tillroll.session import new_scratch_path
from tillroll.sinks.redis import RedisMirror
from tillroll.sinks.table import SumTable, Table
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.job import OrderJob


class CounterJob(OrderJob):
    """Base class for jobs with a counter table. Each batch's updated counters are also sent to ``mirror``, if set."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        strict: bool = False,
        mirror: RedisMirror | None = None,
    ):
        super().__init__(spark, store, strict)
        self.mirror = mirror
        self.counters = SumTable(spark, f"{self.store}/counters", COUNTER_KEYS)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        self.counters.append(increments, batch_id)
        if self.mirror:
            self.mirror.write(
                self.counters.read(matching=increments.select(*COUNTER_KEYS))
            )


class PaidCounters(CounterJob):
    """Maintains a running count of paid orders per day and writes each batch's daily paid amount to ``batch_fees``."""

    time_chars = DAY_CHARS

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        strict: bool = False,
        mirror: RedisMirror | None = None,
        print_fees: bool = False,
    ):
        super().__init__(spark, store, strict, mirror)
        self.print_fees = print_fees
        self.batch_fees = Table(spark, f"{self.store}/batch_fees")

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        daily_metrics = aggregate_metrics_by(with_order_columns(records), "day")
        fees = daily_metrics.select(
            lit(batch_id).cast("bigint").alias("batch_id"), "day", "fee"
        )
        self.batch_fees.append(fees, batch_id)
        if self.print_fees:
            fees.orderBy(desc("day")).show(fees.count(), truncate=False)
        self.add(build_plain_counters(daily_metrics), batch_id)

    def result(self) -> DataFrame:
        fees_by_key = self.batch_fees.read().groupBy(
            concat(lit(PLAIN_PREFIX), "day").alias("counter_key")
        )
        return (
            self.counters.read()
            .drop("counter_field")
            .join(fees_by_key.agg(*sum_columns("fee")), "counter_key")
        )


class HashCounters(CounterJob):
    """Maintains one hash per day with the daily and hourly order count, paid order count and paid amount."""

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        self.add(build_hash_counters(with_order_columns(records)), batch_id)

    def result(self) -> DataFrame:
        return self.counters.read()


def stream_daily_paid_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return each day's paid-order counter and its paid amount summed across batches."""
    job = PaidCounters(spark, new_scratch_path(spark, "paid-counters"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_order_hash_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into an empty store and return the daily hash counters."""
    job = HashCounters(spark, new_scratch_path(spark, "hash-counters"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_counters_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the whole topic to the existing counters across a simulated crash, a restart and a no-op restart."""
    store = new_scratch_path(spark, "hash-counters")
    messages = stream_table(spark, data_dir, "order_messages")
    first_run = HashCounters(spark, store)
    first_run.counters.seed(read_table(spark, data_dir, "counter_store"))
    first_run.rehearse_stop(messages)
    HashCounters(spark, store).catch_up(messages)
    return HashCounters(spark, store).catch_up(messages).result()
