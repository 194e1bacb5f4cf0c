"""Forecast next week's hourly order counts for capacity planning.

The model is a linear trend with multiplicative day-of-week and hour-of-day seasonality. It is refitted after
clipping outliers from the first fit, so outages and spikes do not carry over into the forecast. Orders are
aggregated to hourly counts first, so all later steps process only 24 rows per day of history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    median,
    percentile,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillroll.functions.moments import (
    DAY,
    HOUR,
    HOUR_CHARS,
    WEEK,
    floor_to,
    format_timestamp,
)
from tillroll.models.training import (
    DEFAULT_TEST_FROM,
    parse_utc_midnight,
    report_metrics,
    new_run_folder,
)
from tillroll.session import materialize
from tillroll.sources.shop import read_timestamped_archive_orders

# Days below this fraction of typical daily volume indicate bad dates or outages, and are excluded from training.
QUIET_DAY_SHARE = 0.25

# Hourly counts are clipped to within this many Poisson standard deviations of the first fit.
OUTLIER_DEVIATIONS = 2.5


def forecast_week(orders: DataFrame, week_start: int) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``week_before`` order counts for each hour of the week."""
    start = col("start")
    history = _with_forecast(_build_hourly_history(orders, week_start))

    # Spikes also inflate the first fit; correct for this with the median residual for the same hour of the week.
    median_residual = median(col("known") - col("forecast")).over(
        Window.partitionBy(start % WEEK)
    )
    history = history.withColumn(
        "typical", greatest(col("forecast") + median_residual, lit(0.0))
    )
    typical = col("typical")
    tolerance = sqrt(col("typical") + 1) * OUTLIER_DEVIATIONS
    clipped = when(
        isnotnull("known"),
        least(greatest("known", typical - tolerance), typical + tolerance),
    )
    week_before = lag("actual", WEEK // HOUR).over(Window.orderBy(start))
    return (
        _with_forecast(history.withColumn("known", clipped))
        .withColumn("week_before", week_before)
        .filter(start >= week_start)
        .select(
            format_timestamp(start, HOUR_CHARS).alias("hour_start"),
            "actual",
            "forecast",
            "week_before",
        )
    )


def _build_hourly_history(orders: DataFrame, week_start: int) -> DataFrame:
    """Return each hour's ``start`` and ``actual`` count for the forecast week, the prior week and all training days.

    ``known`` holds the count for training days only: days before the forecast week with enough order volume.
    """
    week_end = week_start + WEEK
    start = col("start")
    # Filter on the raw string, not the parsed timestamp, so predicate pushdown can skip later records.
    counts = orders.filter(col("order_time") < format_timestamp(lit(week_end))).groupBy(
        floor_to(col("moment"), HOUR)
    )
    counts = materialize(counts.count().toDF("start", "actual"))
    daily_totals = (
        counts.filter(start < week_start)
        .groupBy(floor_to(start, DAY))
        .sum("actual")
        .toDF("midnight", "total")
    )
    # Weight the median by order count so that it is robust to many near-empty days caused by bad dates.
    median_daily_total = daily_totals.select(
        percentile("total", 0.5, col("total"))
    ).scalar()
    training_days = daily_totals.filter(
        col("total") >= median_daily_total * QUIET_DAY_SHARE
    )
    recent_days = orders.sparkSession.range(
        week_start - WEEK, week_end, DAY, numPartitions=1
    ).toDF("midnight")
    hours_of_day = explode(sequence("midnight", col("midnight") + DAY - 1, lit(HOUR)))
    calendar = training_days.join(recent_days, "midnight", "full").withColumn(
        "start", hours_of_day
    )
    history = calendar.join(counts, "start", "left").fillna(0, "actual")
    return history.select(
        start, "actual", when(isnotnull("total"), col("actual")).alias("known")
    )


def _with_forecast(history: DataFrame) -> DataFrame:
    """Add a ``forecast`` for every hour, fitted on the hours with a non-null ``known`` count."""
    start = col("start")
    known = col("known")
    global_window = Window.partitionBy()

    def compute_seasonal_factor(season: Column) -> Column:
        season_window = Window.partitionBy(season)
        expected = F.sum(when(known.isNotNull(), col("trend"))).over(season_window)
        return coalesce(
            try_divide(F.sum(known).over(season_window), expected), lit(1.0)
        )

    # Centre time within each hour of the week so that weekly seasonality does not bias the slope.
    known_start = when(known.isNotNull(), start)
    history = history.withColumn(
        "lead", known_start - avg(known_start).over(Window.partitionBy(start % WEEK))
    )
    slope = coalesce(regr_slope(known, "lead").over(global_window), lit(0.0))
    trend = avg(known).over(global_window) + slope * (
        start - avg(known_start).over(global_window)
    )
    history = history.withColumn("trend", greatest(trend, lit(0.0)))
    return history.withColumn(
        "forecast",
        col("trend")
        * compute_seasonal_factor(start % DAY)
        * compute_seasonal_factor(floor_to(start, DAY) % WEEK),
    )


def hourly_order_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: str = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Save a forecast for the week starting at ``test_from``, and compare its error with a seasonal naive baseline."""
    run_folder = new_run_folder(spark, target, "order-forecast")
    forecast = forecast_week(
        read_timestamped_archive_orders(spark, data_dir), parse_utc_midnight(test_from)
    )
    forecast = materialize(forecast, f"{run_folder}/forecast")
    errors = [
        F.sum(F.abs(forecast[name] - forecast["actual"])).alias(f"{name}_error")
        for name in ("forecast", "week_before")
    ]
    report_metrics(spark, run_folder, forecast.agg(*errors).first().asDict())
    return forecast.drop("week_before")
