"""Reports on the web access log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from tillroll.functions.agents import browser_family, device_type, operating_system
from tillroll.functions.moments import MINUTE, format_date, floor_to
from tillroll.functions.weblog import (
    COURSE_PAGE_PREFIX,
    LINE_FIELDS,
    SITE_HOST,
    referer_path,
)
from tillroll.operators.blocklist import Blocklist
from tillroll.operators.lookup import join_lookup
from tillroll.operators.ordered import top_n_per_group
from tillroll.operators.pagerank import page_rank
from tillroll.operators.requests import extract_log_fields, parse_valid_requests
from tillroll.operators.timeline import aggregate_time_slots, merge_intervals
from tillroll.session import materialize
from tillroll.sources.shop import read_web_requests
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

CART_PATH = "/cart"
CHECKOUT_PATH = "/checkout"


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into nine unvalidated string fields, all null if it does not match the log format."""
    return extract_log_fields(read_table(spark, data_dir, "access_lines")).select(
        "line_id", "matched", *LINE_FIELDS
    )


def access_top_paths(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return each day's most requested paths, excluding blocked IPs, and log how many requests were removed."""
    blocklist = Blocklist(read_table(spark, data_dir, "block_entries"), "ip")
    counts = materialize(
        blocklist.mark(
            read_web_requests(spark, data_dir).select("line_id", "day", "ip", "path")
        )
        .groupBy("blocked", "day", "path")
        .agg(count("*").alias("requests"), count_distinct("ip").alias("addresses"))
    )
    log.info(
        "the blocklist removed %d requests",
        counts.filter("blocked").agg(F.sum("requests")).first()[0] or 0,
    )
    allowed = counts.filter(~col("blocked") & isnotnull("path"))
    top_paths = top_n_per_group(allowed, ["day"], [desc("requests"), "path"], places)
    return top_paths.select("day", "place", "path", "requests", "addresses")


def access_sessions(
    spark: SparkSession, data_dir: str, gap: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize requests by IP and user agent. More than ``gap`` seconds of inactivity ends a session."""
    visitor_keys = ["ip", "agent"]
    event = struct("moment", "line_id", "path")
    requests = read_web_requests(spark, data_dir).filter(isnotnull("ip"))
    events = requests.withColumns({"entry": event, "exit": event, "requests": lit(1)})
    aggs = [
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.sum("requests").alias("requests"),
    ]
    return merge_intervals(
        aggregate_time_slots(events, visitor_keys, gap, aggs), visitor_keys, gap, aggs
    ).select(
        col("entry.line_id").alias("first_line_id"),
        *visitor_keys,
        timestamp_seconds("first_at").alias("started_at"),
        (col("last_at") - col("first_at")).alias("duration_seconds"),
        "requests",
        col("entry.path").alias("entry_path"),
        col("exit.path").alias("exit_path"),
    )


def checkout_funnel(
    spark: SparkSession, data_dir: str, gap: int = 30 * MINUTE
) -> DataFrame:
    """Count the sessions reaching each funnel stage (course page, cart, checkout), by session start date.

    Each session is aggregated to its first view, last cart request and last checkout, to avoid sorting or collecting
    its events. It completes the funnel if any cart request falls between its first view and last checkout.
    """
    visitor_keys = ["ip", "agent"]
    event = struct("moment", "line_id")
    path = col("path")
    lines = read_table(spark, data_dir, "access_lines")
    is_course_page = path.rlike(rf"\A{COURSE_PAGE_PREFIX}[^/]+\z")
    stages = {
        "view": is_course_page,
        "cart": path == CART_PATH,
        "pay": path == CHECKOUT_PATH,
    }
    events = parse_valid_requests(lines).filter(isnotnull("ip"))
    events = events.withColumns(
        {name: when(condition, event) for name, condition in stages.items()}
    )
    aggs = [
        F.min("view").alias("view"),
        F.max("cart").alias("cart"),
        F.max("pay").alias("pay"),
    ]
    sessions = materialize(
        merge_intervals(
            aggregate_time_slots(events, visitor_keys, gap, aggs),
            visitor_keys,
            gap,
            aggs,
        )
    )

    # Each of a visitor's time slots belongs to one session, so a cart request joins to at most one candidate.
    slots = explode(
        sequence(floor_to(col("view.moment"), gap), "pay.moment", lit(gap))
    ).alias("slot")
    candidates = sessions.filter(col("view") < col("pay")).select(
        *visitor_keys, "view", "pay", slots
    )
    carts = parse_valid_requests(
        lines.filter(col("log_line").contains(f" {CART_PATH}"))
    ).filter(stages["cart"])
    carts = carts.select(
        *visitor_keys, floor_to(col("moment"), gap).alias("slot"), event.alias("step")
    )
    matched = join_lookup(carts, candidates, [*visitor_keys, "slot"]).filter(
        col("step").between(col("view"), col("pay"))
    )
    completed = matched.select(
        *visitor_keys, "view", lit(True).alias("completed")
    ).distinct()
    return (
        sessions.join(completed, [*visitor_keys, "view"], "left")
        .groupBy(format_date(col("first_at")).alias("day"))
        .agg(
            count("*").alias("visits"),
            count("view").alias("viewed"),
            count_if(col("view") < col("cart")).alias("carted"),
            count("completed").alias("checked_out"),
        )
        .withColumn("conversion", try_divide("checked_out", "viewed"))
    )


def access_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests by browser family, OS and device type. Each user agent is parsed once per day."""
    user_agent = col("agent")
    agent_counts = read_web_requests(spark, data_dir).groupBy("day", "agent").count()
    return agent_counts.groupBy(
        "day",
        browser_family(user_agent).alias("browser_family"),
        operating_system(user_agent).alias("operating_system"),
        device_type(user_agent).alias("device_kind"),
    ).agg(F.sum("count").alias("requests"))


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, per_mille: int = 2
) -> DataFrame:
    """Find heavy-hitter IPs with at least ``per_mille / 1000`` of all requests and flag those already blocklisted.

    Per-IP counts are partially aggregated before the shuffle, so they are exact at about the cost of a sketch.
    """
    requests = read_web_requests(spark, data_dir).filter(isnotnull("ip"))
    counts = materialize(requests.groupBy("ip").agg(count("*").alias("requests")))
    heavy_hitters = counts.filter(
        col("requests") * 1000 >= counts.select(F.sum("requests")).scalar() * per_mille
    )
    blocklist = Blocklist(read_table(spark, data_dir, "block_entries"), "ip")
    return blocklist.mark(heavy_hitters).withColumnRenamed("blocked", "listed")


def page_flow_rank(
    spark: SparkSession, data_dir: str, host: str = SITE_HOST
) -> DataFrame:
    """Compute PageRank for the paths on ``host``, with edges weighted by page transition counts."""
    transitions = (
        read_web_requests(spark, data_dir)
        .select(referer_path(col("referer"), host), "path")
        .toDF("src", "dst")
    )
    edges = (
        transitions.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).toDF("path", "score", "moves_in")
