"""Detect IP addresses that behave like crawlers or scrapers.

IPs that are blocklisted, or whose user agents identify as automated, are labelled as known bots. The model uses
only behavioural features, so it also detects scrapers that spoof a browser user agent. Every IP is used for
training and is scored, with a sample weight that increases with its request count.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    pmod,
    stddev,
    when,
    xxhash64,
)

from tillroll.functions.agents import is_automated
from tillroll.functions.moments import DAY, HOUR, MINUTE
from tillroll.models.logistic import fit_logistic, with_probability
from tillroll.models.training import report_metrics, new_run_folder
from tillroll.operators.blocklist import Blocklist
from tillroll.operators.ordered import with_previous_row
from tillroll.session import materialize
from tillroll.sources.shop import read_web_requests
from tillroll.sources.tables import read_table

BEHAVIOUR_FEATURES = (
    "clock_coverage",
    "path_variety",
    "unreferred_share",
    "anonymous_share",
    "asset_share",
    "short_gap_share",
    "gap_regularity",
)

BOT_SCORE_THRESHOLD = 0.9

# Smoothing pseudo-count: each IP is treated as having this many extra requests with average behaviour.
PRIOR_REQUESTS = 5

# One in this many IPs is held out of a second fit and used for evaluation.
HOLDOUT_MODULUS = 3

# Longest gap between requests that is typical of a person browsing.
_SHORT_GAP_SECONDS = 5 * MINUTE

_VARIETY_SCALE = 20

# Static assets that a browser fetches along with a page.
_ASSET_PATH_PATTERN = r"\.(js|css|png|jpe?g|gif|svg|webp|ico|woff2?|mp4)\z"


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / F.count("*")


def _dampen_count(count: Column) -> Column:
    """Apply a monotonic, saturating transform so that recrawling a large site still yields high path variety."""
    return count / (count + _VARIETY_SCALE)


def compute_ip_behaviour(requests: DataFrame) -> DataFrame:
    """Compute each IP's request count, ``BEHAVIOUR_FEATURES`` and ``declared`` flag (mostly bot user agents).

    Humans browse in short, widely spaced sessions, revisit pages, follow links, sign in and load assets. Crawlers
    spread requests evenly over the day and do little of that. No feature decays as request volume grows.
    """
    indicators = {
        "unreferred_share": col("referer").isin("", "-"),
        "anonymous_share": isnull("userid"),
        "asset_share": col("path").rlike(_ASSET_PATH_PATTERN),
    }
    annotated = requests.filter(isnotnull("ip")).withColumns(
        indicators | {"automated": is_automated(col("agent"))}
    )
    ip_requests = materialize(
        annotated.select("ip", "moment", "path", "automated", *indicators)
    )
    hour_bit = F.pow(2, floor(pmod("moment", lit(DAY)) / HOUR)).cast("int")
    request_stats = ip_requests.groupBy("ip").agg(
        F.count("*").alias("requests"),
        (bit_count(bit_or(hour_bit)) / least(F.count("*"), lit(24))).alias(
            "clock_coverage"
        ),
        (_dampen_count(count_distinct("path")) / _dampen_count(F.count("*"))).alias(
            "path_variety"
        ),
        *[_fraction_where(col(name)).alias(name) for name in indicators],
        (_fraction_where(col("automated")) > 0.5).alias("declared"),
    )
    gap = col("moment") - col("previous.moment")
    gap_stats = with_previous_row(
        ip_requests.select("ip", "moment").distinct(), ["ip"], ["moment"]
    ).groupBy("ip")
    gap_stats = gap_stats.agg(
        _fraction_where(gap <= _SHORT_GAP_SECONDS).alias("short_gap_share"),
        coalesce(1 / (1 + stddev(log(gap))), lit(0.0)).alias("gap_regularity"),
    )
    return request_stats.join(gap_stats, "ip").select(
        "ip", "requests", *BEHAVIOUR_FEATURES, "declared"
    )


def _with_features(ip_stats: DataFrame) -> DataFrame:
    """Add ``evidence``, a shrinkage factor from 0 to 1, and the mean-centred ``features`` scaled by it."""
    means = ip_stats.agg(*map(avg, BEHAVIOUR_FEATURES)).first()
    evidence = col("requests") / (col("requests") + PRIOR_REQUESTS)
    features = [
        (col(name) - (mean or 0)) * evidence
        for name, mean in zip(BEHAVIOUR_FEATURES, means)
    ]
    return ip_stats.withColumns({"evidence": evidence, "features": array(*features)})


def _fit_model(ip_features: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier with class weights that balance known bots against all other IPs."""
    is_known_bot = col("listed") | col("declared")
    evidence = col("evidence")
    bot_weight, other_weight = ip_features.agg(
        F.sum(when(is_known_bot, evidence)), F.sum(when(~is_known_bot, evidence))
    ).first()
    weight = evidence * when(
        is_known_bot, (other_weight or 1) / (bot_weight or 1)
    ).otherwise(1.0)
    return fit_logistic(
        ip_features, is_known_bot, len(BEHAVIOUR_FEATURES), weight, penalty=0.01
    )


def evaluate_holdout(ip_features: DataFrame) -> dict[str, float | None]:
    """Fit on the training split and return the fractions of listed, declared and other holdout IPs flagged as bots."""
    is_holdout = pmod(xxhash64("ip"), lit(HOLDOUT_MODULUS)) == 0
    scored = with_probability(
        ip_features.filter(is_holdout),
        _fit_model(ip_features.filter(~is_holdout)),
        "bot_score",
    )
    flagged = (col("bot_score") >= BOT_SCORE_THRESHOLD).cast("int")
    listed = col("listed")
    declared = col("declared")
    metrics = scored.agg(
        count_if(listed).alias("held_out_listed"),
        avg(when(listed, flagged)).alias("listed_recall"),
        count_if(declared).alias("held_out_declared"),
        avg(when(declared, flagged)).alias("declared_recall"),
        avg(when(~listed & ~declared, flagged)).alias("others_flagged"),
    )
    return metrics.first().asDict()


def access_bot_detection(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each IP's behavioural features, ``bot_score``, and whether it is ``listed`` or newly ``proposed``.

    Saves the model with its evaluation metrics, and writes the proposed entries in the blocklist schema for review.
    """
    run_folder = new_run_folder(spark, target, "bot-detection")
    blocklist = Blocklist(read_table(spark, data_dir, "block_entries"), "ip")
    ip_stats = blocklist.mark(compute_ip_behaviour(read_web_requests(spark, data_dir)))
    ip_features = _with_features(
        materialize(ip_stats.withColumnRenamed("blocked", "listed"))
    )
    model = _fit_model(ip_features)
    model.save(f"{run_folder}/model")

    scored = with_probability(ip_features, model, "bot_score").drop(
        "features", "evidence"
    )
    scored = scored.withColumn(
        "proposed", ~col("listed") & (col("bot_score") >= BOT_SCORE_THRESHOLD)
    )
    entries = scored.filter("proposed").select(
        lit("ip").alias("entry_kind"), col("ip").alias("entry_text")
    )
    proposed_count = materialize(entries, f"{run_folder}/proposed_entries").count()
    report_metrics(
        spark, run_folder, {"proposed": proposed_count} | evaluate_holdout(ip_features)
    )
    return scored
