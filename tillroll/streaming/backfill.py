"""Hourly metrics backfilled from the order archive and then updated from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillroll.functions.records import ID_COLUMNS, record_key
from tillroll.operators.figures import aggregate_metrics_by, sum_if
from tillroll.operators.orders import filter_valid_orders, with_order_columns
from tillroll.session import new_scratch_path
from tillroll.sinks.table import (
    SumTable,
    Table,
    to_day_partition,
    collect_day_partitions,
)
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.job import OrderJob


class BackfilledFigures(OrderJob):
    """Updates backfilled metrics from the topic, deduplicating messages against the archive.

    The backfill runs only on the first start. The first batch then loads the archive's distinct records into the state
    store, where messages from archived days are looked up by record key. Messages from later days skip the lookup.
    """

    keeps_state = True
    ids = ID_COLUMNS

    def __init__(self, spark: SparkSession, store: str, strict: bool = False):
        super().__init__(spark, store, strict)
        self.figures = SumTable(spark, f"{self.store}/figures", ["day", "hour"])
        self.backfilled = Table(spark, f"{self.store}/backfilled")

    def prepare(self, messages: DataFrame, archive: DataFrame) -> DataFrame:
        archived = filter_valid_orders(archive)
        self.backfilled.seed(
            archived.select("day", record_key().alias("record")).distinct()
        )
        self.figures.seed(
            aggregate_metrics_by(archived, "day", "hour").withColumn(
                "streamed", lit(0).cast("bigint")
            )
        )
        orders = with_order_columns(super().prepare(messages))
        may_be_archived = isnull("reason") & to_day_partition(col("day")).isin(
            collect_day_partitions(self.backfilled.read())
        )
        columns = ["day", "hour", "paid", "paid_amount"]
        # Stream-stream anti joins are unsupported, so count every message and emit a retraction for each duplicate.
        duplicates = orders.filter(may_be_archived).select(
            *columns, record_key().alias("record")
        )
        duplicates = duplicates.join(
            self.backfilled.stream_seed().select("record"), "record"
        )
        additions = orders.select(
            "partition_id",
            "msg_offset",
            "msg_value",
            "reason",
            *columns,
            lit(1).alias("sign"),
        )
        return additions.unionByName(
            duplicates.select(*columns, lit(-1).alias("sign")), allowMissingColumns=True
        )

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        # Sum as decimal, since intermediate fee totals can overflow 64 bits before duplicates cancel out.
        fee = F.sum(col("sign") * col("paid_amount").cast("decimal(19,0)")).cast(
            "bigint"
        )
        hourly_metrics = records.groupBy("day", "hour").agg(
            F.sum("sign").alias("total"),
            sum_if(col("paid"), "sign").alias("success"),
            fee.alias("fee"),
        )
        self.figures.append(
            hourly_metrics.withColumn("streamed", col("total")), batch_id
        )

    def result(self) -> DataFrame:
        return self.figures.read()


def backfill_then_stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics over the archive and the whole topic, without double-counting their overlap."""
    job = BackfilledFigures(spark, new_scratch_path(spark, "backfilled-figures"))
    messages = stream_table(spark, data_dir, "order_messages")
    return job.catch_up(messages, read_table(spark, data_dir, "order_archive")).result()
