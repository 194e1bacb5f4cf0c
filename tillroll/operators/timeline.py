"""Sessionization and as-of joins. Rows are pre-aggregated by time bucket to bound window partition sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tillroll.functions.moments import floor_to


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], gap: int, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate events to one row per key and ``slot`` of ``gap`` seconds, with ``first_at`` and ``last_at``.

    Events within a slot are never more than ``gap`` apart, so session boundaries are preserved, and even a hot
    key has at most one row per time slot.
    """
    slots = events.groupBy(*keys, floor_to(col("moment"), gap).alias("slot"))
    return slots.agg(
        F.min("moment").alias("first_at"), F.max("moment").alias("last_at"), *aggregates
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's [``first_at``, ``last_at``] intervals that overlap or are at most ``gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_opens_run", col("first_at") - max_previous_end > gap)
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates
        )
        .drop("_run")
    )


def with_latest_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback: int,
    tiebreaker: str,
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``event`` by as-of join: the key's latest event 0 to ``lookback`` seconds before the probe, or null.

    ``event`` is a struct of ``moment``, ``tiebreaker`` and ``detail_columns``; ties go to the highest ``tiebreaker``.
    Probes should be unique per key and timestamp. Time is split into buckets of ``lookback`` seconds and each event
    is replicated to its own bucket and the next, so a window partition holds at most 3 * ``lookback`` rows.
    """
    time_bucket = floor_to(col("moment"), lookback)
    latest_event_aggs = [
        F.max(tiebreaker).alias(tiebreaker),
        *[max_by(name, tiebreaker).alias(name) for name in detail_columns],
    ]
    bucketed_events = (
        events.dropna(subset=list(keys))
        .groupBy(*keys, "moment")
        .agg(struct("moment", *latest_event_aggs).alias("event"))
        .withColumns(
            {
                "_is_probe": lit(False),
                "_stretch": explode(array(time_bucket, time_bucket + lookback)),
            }
        )
    )
    bucketed_probes = probes.withColumns(
        {"_is_probe": lit(True), "_stretch": time_bucket}
    )
    window = Window.partitionBy(*keys, "_stretch").orderBy("moment", "_is_probe")
    return (
        bucketed_probes.unionByName(bucketed_events, allowMissingColumns=True)
        .withColumn(
            "event",
            last("event", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("_is_probe")
        .withColumn(
            "event", when(col("moment") - col("event.moment") <= lookback, col("event"))
        )
        .drop("_is_probe", "_stretch")
    )
