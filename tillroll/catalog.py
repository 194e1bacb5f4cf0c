"""Registry of all queries and streaming jobs exposed through the CLI."""

from pyspark.sql import SparkSession

from tillroll.loads import checked, landed, publish, repair, replay, reports, strict
from tillroll.models import bots, forecast, propensity, recommend, segments
from tillroll.plans import (
    accounts,
    counters,
    courses,
    kpis,
    marketing,
    messages,
    offsets,
    payments,
    trends,
    web,
    words,
)
from tillroll.streaming import (
    access_files,
    backfill,
    bursts,
    dashboard,
    landing,
    log_files,
    offset_counters,
    orders,
    resume,
    windows,
)
from tillroll.streaming import counters as live_counters
from tillroll.streaming import web as live_web
from tillroll.streaming import words as live_words
from tillroll.streaming.job import StreamJob, read_store_owner

REPORTS = (
    kpis.daily_kpis,
    kpis.hourly_kpis,
    kpis.minute_kpis,
    kpis.paid_ratio_by_grain,
    kpis.tumbling_kpis,
    kpis.sliding_kpis,
    kpis.micro_batch_paid_fee,
    kpis.topic_paid_counters,
    kpis.topic_hash_counters,
    messages.order_log_parse,
    messages.order_facts,
    messages.message_field_profile,
    messages.arrival_delay_profile,
    messages.late_day_restatements,
    messages.late_loss_by_grace,
    messages.topic_peak_batches,
    trends.intraday_running_totals,
    trends.hourly_week_over_week,
    trends.order_volume_anomalies,
    trends.order_silence_gaps,
    offsets.consumer_lag,
    offsets.offset_commit_audit,
    offsets.counter_corrections,
    counters.counter_hash_readback,
    counters.counter_store_audit,
    payments.payment_delay_by_day,
    payments.double_charge_suspects,
    payments.approx_paid_fee_quantiles,
    accounts.user_order_summary,
    accounts.buyer_cohort_retention,
    accounts.approx_distinct_buyers,
    accounts.linked_account_groups,
    courses.course_daily_kpis,
    courses.course_copurchase_pairs,
    courses.frequent_course_bundles,
    marketing.course_view_conversion,
    marketing.referrer_revenue_attribution,
    web.access_log_parse,
    web.access_top_paths,
    web.access_sessions,
    web.checkout_funnel,
    web.access_agent_families,
    web.approx_heavy_addresses,
    web.page_flow_rank,
    words.blocklist_word_counts,
)

LOADS = (
    checked.order_message_quarantine,
    checked.access_log_ingest,
    strict.strict_order_load,
    reports.batch_order_report,
    reports.daily_report_upsert,
    landed.landed_log_report_refresh,
    replay.quarantine_repair_replay,
    repair.counter_rebuild_from_archive,
    repair.archive_topic_reconcile,
    publish.order_message_publish,
    publish.order_load_test,
)

MODELS = (
    propensity.payment_propensity_model,
    forecast.hourly_order_forecast,
    recommend.course_recommendations,
    segments.buyer_segments,
    bots.access_bot_detection,
)

# Streaming jobs that run once over the input tables and write to a temporary store.
REPLAYS = (
    live_counters.stream_daily_paid_counters,
    live_counters.stream_order_hash_counters,
    live_counters.stream_counters_exactly_once,
    resume.stream_resume_from_offsets,
    offset_counters.stream_counters_from_saved_offsets,
    dashboard.stream_kpis_all_grains,
    dashboard.stream_blocked_user_kpis,
    dashboard.stream_course_leaderboard,
    dashboard.stream_approx_hourly_users,
    windows.stream_sliding_window_kpis,
    windows.stream_closed_window_kpis,
    windows.stream_paid_ratio_alerts,
    orders.stream_dedup_kpis,
    orders.stream_order_state_upsert,
    orders.stream_unpaid_order_timeouts,
    bursts.stream_user_order_bursts,
    landing.stream_raw_log_landing,
    backfill.backfill_then_stream_kpis,
    live_web.stream_access_traffic,
    live_web.stream_view_to_order_match,
    live_words.stream_blocklist_dropped,
)

QUERIES = REPORTS + LOADS + MODELS + REPLAYS

STREAM_JOBS = {
    "paid-counters": live_counters.PaidCounters,
    "hash-counters": live_counters.HashCounters,
    "offset-counters": offset_counters.OffsetCounters,
    "resuming-consumer": resume.ResumingConsumer,
    "grain-figures": dashboard.GrainFigures,
    "unblocked-figures": dashboard.UnblockedFigures,
    "course-leaderboard": dashboard.CourseLeaderboard,
    "hourly-users": dashboard.HourlyUsers,
    "sliding-windows": windows.SlidingWindows,
    "closed-windows": windows.ClosedWindows,
    "paid-ratio-alerts": windows.PaidRatioAlerts,
    "clean-orders": orders.CleanOrders,
    "order-states": orders.OrderStates,
    "unpaid-timeouts": orders.UnpaidTimeouts,
    "order-bursts": bursts.OrderBursts,
    "raw-landing": landing.RawLanding,
    "backfilled-figures": backfill.BackfilledFigures,
    "log-file-ingest": log_files.LogFileIngest,
    "access-file-ingest": access_files.AccessFileIngest,
    "web-traffic": live_web.WebTraffic,
    "view-matches": live_web.ViewMatches,
    "word-filter": live_words.WordFilter,
}


def open_job(spark: SparkSession, store_path: str) -> StreamJob:
    """Instantiate the job that owns a store, using the saved settings that its data depends on."""
    owner = read_store_owner(spark, store_path)
    job_classes = {job_class.__name__: job_class for job_class in STREAM_JOBS.values()}
    return job_classes[owner["job"]](spark, store_path, **owner["settings"])
