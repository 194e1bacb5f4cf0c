"""Batch pipeline from the landing zone: load new messages into the detail table and restate affected report days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillroll.functions.moments import arrival_timestamp, format_date
from tillroll.loads.checked import IncompleteLoadError
from tillroll.loads.reports import compute_daily_metrics
from tillroll.operators.orders import order_details, parse_messages
from tillroll.session import materialize, new_scratch_path
from tillroll.sinks.table import KeyedTable, Table
from tillroll.sources.tables import read_table
from tillroll.streaming.landing import RawLanding


def load_landed_messages(
    landing: RawLanding, details: Table, quarantine: Table
) -> None:
    """Incrementally load new landed messages into the detail and quarantine tables, then reconcile row counts.

    Progress is tracked by landing batch id, which is preserved by compaction. Each table appends only the batches
    it is missing, so the next run completes a partially failed load.
    """
    latest_batch = landing.messages.last_batch()
    if latest_batch is None:
        raise FileNotFoundError(f"nothing has been landed in {landing.store}")
    if latest_batch == details.last_batch():
        return
    batch_filter = col("landed_batch") <= latest_batch
    parsed = parse_messages(
        landing.landed_after(details.last_batch()).filter(batch_filter)
    )
    parsed = materialize(
        parsed.withColumn("msg_value", when(isnotnull("reason"), col("msg_value")))
    )
    invalid_df = parsed.filter(isnotnull("reason"))
    if (last_quarantined_batch := quarantine.last_batch()) is not None:
        invalid_df = invalid_df.filter(col("landed_batch") > last_quarantined_batch)
    quarantine.append(
        invalid_df.select("partition_id", "msg_offset", "msg_value", "reason"),
        latest_batch,
    )
    details.append(order_details(parsed.filter(isnull("reason"))), latest_batch)
    landed = landing.messages.read().filter(batch_filter).count()
    loaded = details.read().count()
    if loaded + (quarantined := quarantine.read().count()) != landed:
        raise IncompleteLoadError(
            f"{landed} messages were landed, but {loaded} loaded and {quarantined} quarantined"
        )


def restate_report(details: Table, report: KeyedTable, run: int = 0) -> None:
    """Recompute and upsert the days with new detail rows, tagging them with ``run`` (by default the next run number).

    The detail table can come from ``load_landed_messages`` or from the log file ingest.
    """
    latest_batch = details.last_batch()
    last_reported_batch = report.last_batch()
    if report.exists() and latest_batch == last_reported_batch:
        return
    daily_metrics = compute_daily_metrics(
        details.read(details.days_changed_after(last_reported_batch))
    )
    if report.exists():
        # Outlier dates share a partition, so exclude days with no new rows to preserve their last_run.
        daily_metrics = daily_metrics.join(
            report.read(), ["day", "total"], "left_anti"
        ).select(daily_metrics.columns)
        run = run or (report.read().agg(F.max("last_run")).first()[0] or 0) + 1
    report.upsert(daily_metrics.withColumn("last_run", lit(run or 1)), latest_batch)


def refresh_report(
    spark: SparkSession,
    details: str,
    report: str,
    landed: str | None = None,
    run: int = 0,
) -> DataFrame:
    """Refresh a stored daily report from a detail table, first loading new messages from ``landed`` if given.

    Invalid messages are written to the ``<details>_quarantine`` table.
    """
    detail_table = Table(spark, details, by_day="day")
    report_table = KeyedTable(spark, report, ["day"])
    if landed:
        quarantine = Table(spark, f"{detail_table.path}_quarantine")
        load_landed_messages(RawLanding(spark, landed), detail_table, quarantine)
    restate_report(detail_table, report_table, run)
    return report_table.read()


def landed_log_report_refresh(
    spark: SparkSession, data_dir: str, second_from: str = "20240304"
) -> DataFrame:
    """Build the daily report in two runs: messages that arrived before the date ``second_from``, then the rest."""
    base_dir = new_scratch_path(spark, "landed-report")
    messages = read_table(spark, data_dir, "order_messages")
    landing = RawLanding(spark, f"{base_dir}/landed")
    before_cutoff = format_date(arrival_timestamp()) < second_from
    for run, arrival_filter in enumerate([before_cutoff, ~before_cutoff], 1):
        landing.land(messages.filter(arrival_filter))
        landing.messages.compact()
        report = refresh_report(
            spark, f"{base_dir}/details", f"{base_dir}/report", landing.store, run
        )
    return report
