"""Tests for model quality on held-out orders and for data leakage from the test period."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.compare import run_sql
from tests.tables import log_line, record, rows_of, write_tables
from tillroll.functions.moments import DAY, HOUR
from tillroll.models import recommend
from tillroll.models.bots import access_bot_detection
from tillroll.models.forecast import forecast_week, hourly_order_forecast
from tillroll.models.propensity import payment_propensity_model
from tillroll.models.recommend import course_recommendations
from tillroll.models.segments import SegmentationModel, buyer_segments
from tillroll.models.training import DEFAULT_TEST_FROM, parse_utc_midnight
from tillroll.sources.shop import read_timestamped_archive_orders

EDGE_CASE_TEST_FROM = "20240310"
BROWSER = "Lantern/3.0 (Phone; Orbit 14)"


def read_metrics(output_dir: Path) -> dict:
    (metrics_path,) = output_dir.glob("*/metrics.json")
    return json.loads(metrics_path.read_text())


def split_user_baskets(
    spark, data_dir: str, test_from: str
) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's purchased courses into train (before ``test_from``) and test (on or after) sets."""
    train, test = defaultdict(set), defaultdict(set)
    for order in read_timestamped_archive_orders(spark, data_dir).collect():
        if order.paid and order.userid and order.courseid:
            (train if order.day < test_from else test)[order.userid].add(order.courseid)
    return train, test


def recommendations_by_user(df) -> dict[str, list[str]]:
    recs = defaultdict(list)
    scores = defaultdict(list)
    for userid, rank, courseid, score in rows_of(df):
        recs[userid].append(courseid)
        scores[userid].append(score)
        assert rank == len(set(recs[userid]))
    assert all(
        values == sorted(values, reverse=True) and np.isfinite(values).all()
        for values in scores.values()
    )
    return recs


def test_propensity_separates_paid_from_unpaid_held_out_orders(
    spark, medium_tables, tmp_path
):
    scores = payment_propensity_model(spark, medium_tables, tmp_path).toPandas()
    paid = scores.probability[scores.paid].to_numpy()
    unpaid = scores.probability[~scores.paid].to_numpy()
    roc_auc = (paid[:, None] > unpaid).mean()
    assert len(scores) == scores.orderid.nunique() > 1000
    assert roc_auc > 0.65
    assert read_metrics(tmp_path)["roc_area"] == pytest.approx(roc_auc, abs=0.005)
    assert read_metrics(tmp_path)["log_loss"] == pytest.approx(
        -np.log([*paid, *(1 - unpaid)]).mean()
    )


def test_held_out_labels_do_not_leak_into_propensity_scores(
    spark, odd_shop, odd_tables, tmp_path
):
    relabeled = [
        (time, *fields, "0" if (time or "") >= EDGE_CASE_TEST_FROM else flag, orderid)
        for time, *fields, flag, orderid in odd_shop["order_archive"]
    ]
    before, after = [
        dict(
            payment_propensity_model(spark, data_dir, test_from=EDGE_CASE_TEST_FROM)
            .drop("paid")
            .collect()
        )
        for data_dir in (odd_tables, write_tables(tmp_path, order_archive=relabeled))
    ]
    assert before and all(0 < probability < 1 for probability in before.values())
    assert after == pytest.approx(before, abs=1e-12)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_tables, tmp_path):
    week = (
        hourly_order_forecast(spark, medium_tables, tmp_path)
        .toPandas()
        .sort_values("hour_start")
    )
    counts = Counter(
        order.order_time[:10]
        for order in read_timestamped_archive_orders(spark, medium_tables).collect()
    )
    assert list(week.hour_start) == [
        f"202402{day}{hour:02}" for day in range(12, 19) for hour in range(24)
    ]
    assert list(week.actual) == [counts[hour] for hour in week.hour_start]
    previous_week = [counts[str(int(hour) - 700)] for hour in week.hour_start]
    errors = [
        (week.actual - predicted).abs().sum()
        for predicted in (week.forecast, previous_week)
    ]
    assert errors[0] < 0.9 * errors[1]
    assert list(read_metrics(tmp_path).values()) == pytest.approx(errors)


def test_forecast_ignores_spikes_outages_outlier_dates_and_future_orders(
    spark, tmp_path
):
    def typical(hour: int) -> int:
        return 12 if hour % 24 >= 8 else 3

    history = [
        record(hour * HOUR)
        for hour in range(-28 * 24, 0)
        if hour // 24 != -9
        for _ in range(typical(hour))
    ]
    history += [record(-30 * HOUR)] * 150 + [
        record(-50 * DAY),
        record(-9000 * DAY),
        record(-1, fee="free"),
    ]
    forecasts = [
        [
            row[2]
            for row in rows_of(
                hourly_order_forecast(spark, data_dir, test_from=EDGE_CASE_TEST_FROM)
            )
        ]
        for data_dir in (
            write_tables(tmp_path / "past", order_archive=history),
            write_tables(
                tmp_path / "with-future", order_archive=history + [record(0)] * 500
            ),
        )
    ]
    assert forecasts[0] == pytest.approx(
        [typical(hour) for hour in range(168)], rel=0.1
    )
    assert forecasts[1] == forecasts[0]


def test_forecast_trains_on_history_regardless_of_age(spark, tmp_path):
    outliers = [record(-step * 99 * DAY) for step in range(2, 99)]
    history = [
        record(hour * HOUR) for hour in range(-20 * 168, -8 * 168)
    ] * 3 + outliers
    week_df = hourly_order_forecast(
        spark,
        write_tables(tmp_path, order_archive=history),
        test_from=EDGE_CASE_TEST_FROM,
    )
    assert [row.forecast for row in week_df.collect()] == pytest.approx([3] * 168)


def test_forecast_pushes_down_end_of_week_filter(spark, small_tables, written_plans):
    forecast_week(
        read_timestamped_archive_orders(spark, small_tables),
        parse_utc_midnight("20240212"),
    )
    assert "LessThan(order_time,20240219000000)" in written_plans[0]


def test_recommendations_beat_popularity_baseline(spark, medium_tables, tmp_path):
    recs = recommendations_by_user(
        course_recommendations(spark, medium_tables, tmp_path)
    )
    train, test = split_user_baskets(spark, medium_tables, DEFAULT_TEST_FROM)
    sales = Counter(course for basket in train.values() for course in basket)
    ranking = sorted(sales, key=lambda course: (-sales[course], course))
    baseline = {
        user: [course for course in ranking if course not in owned][:10]
        for user, owned in train.items()
    }
    eval_users = [
        user for user, owned in train.items() if test[user] & sales.keys() - owned
    ]
    hit_rates = [
        np.mean([bool(test[user] & set(top_k[user])) for user in eval_users])
        for top_k in (recs, baseline)
    ]
    assert hit_rates[0] > 1.2 * hit_rates[1]
    assert list(read_metrics(tmp_path).values()) == pytest.approx(
        [len(eval_users), *hit_rates]
    )


def test_recommends_up_to_k_unowned_courses_per_buyer(
    spark, odd_tables, no_shortcuts, monkeypatch
):
    monkeypatch.setattr(recommend, "COURSES_PER_BLOCK", 4)
    recs = recommendations_by_user(
        course_recommendations(
            spark, odd_tables, test_from=EDGE_CASE_TEST_FROM, places=5
        )
    )
    train, _ = split_user_baskets(spark, odd_tables, EDGE_CASE_TEST_FROM)
    catalogue = set().union(*train.values())
    assert recs.keys() <= train.keys()
    for user, owned in train.items():
        assert set(recs[user]) <= catalogue - owned
        assert len(recs[user]) == min(5, len(catalogue - owned))


def test_recommendations_are_empty_without_purchases(spark, tmp_path):
    assert course_recommendations(spark, write_tables(tmp_path)).collect() == []


def test_segments_have_low_inertia_and_saved_model_reproduces_them(
    spark, medium_tables, tmp_path
):
    result_df = buyer_segments(spark, medium_tables, tmp_path)
    buyers = result_df.toPandas()
    features = np.column_stack(
        [
            np.log1p(buyers.total),
            buyers.success / buyers.total,
            np.log1p(buyers.fee.clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(buyers.segment) == set(range(5))
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.98
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    (model_dir,) = tmp_path.iterdir()
    assert rows_of(
        SegmentationModel.load(spark, model_dir).assign(result_df.drop("segment"))
    ) == rows_of(result_df)


@pytest.mark.parametrize("third_fee, segments", [("-9", 1), ("300", 2)])
def test_buyers_with_identical_features_share_a_segment(
    spark, tmp_path, third_fee, segments
):
    records = [
        record(userid="a", fee="0"),
        record(userid="b", fee="-5"),
        record(userid="c", fee=third_fee),
    ]
    records += [
        record(userid="unpaid", flag="0"),
        record(userid=""),
        record(userid=None),
    ]
    buyers = buyer_segments(
        spark, write_tables(tmp_path, order_archive=records)
    ).collect()
    assert {buyer.userid: buyer.segment for buyer in buyers} == {
        "a": 0,
        "b": 0,
        "c": segments - 1,
    }


def test_bot_detection_proposes_low_and_high_volume_spoofed_scrapers_but_not_humans(
    spark, tmp_path
):
    # Synthetic traffic: humans with short sessions, some sharing a gateway IP, and crawlers with hourly requests.
    def visit(ip: str, user: int) -> list[str]:
        paths = ["/", "/app.js", "/cart", "/", "/cart", f"/course/{user}"]
        return [
            log_line(
                user * HOUR + step,
                ip,
                user,
                f"GET {path} HTTP/1.1",
                referer="/" if step else "-",
                agent=BROWSER,
            )
            for step, path in enumerate(paths)
        ]

    def crawl(ip: str, agent: str, pages: int = 30) -> list[str]:
        return [
            log_line(
                page * HOUR, ip, request=f"GET /course/{page} HTTP/1.1", agent=agent
            )
            for page in range(pages)
        ]

    lines = [
        line
        for user in range(40)
        for ip in (f"10.0.0.{user}", "203.0.113.1")
        for line in visit(ip, user)
    ]
    lines += (
        crawl("192.0.2.1", "Examplebot/1.0")
        + crawl("192.0.2.2", BROWSER)
        + crawl("192.0.2.3", BROWSER)
    )
    lines += (
        crawl("192.0.2.4", BROWSER, pages=200) * 50
        + crawl("10.9.9.9", BROWSER, pages=1)
        + [None, "junk"]
    )
    data_dir = write_tables(
        tmp_path, access_lines=enumerate(lines), block_entries=[("ip", "192.0.2.2")]
    )
    result_df = access_bot_detection(spark, data_dir, tmp_path / "runs")
    unlisted_bots = ["192.0.2.1", "192.0.2.3", "192.0.2.4"]
    assert result_df.count() == 46
    assert rows_of(result_df.where("proposed").select("ip")) == [
        (ip,) for ip in unlisted_bots
    ]
    saved_entries = run_sql(
        f"select * from '{tmp_path}/runs/*/proposed_entries/*.parquet' order by all",
        data_dir,
    )
    assert saved_entries.to_pydict() == {
        "entry_kind": ["ip"] * 3,
        "entry_text": unlisted_bots,
    }


def test_bot_detection_recalls_held_out_blocklisted_ips_from_request_timing_alone(
    spark, tmp_path
):
    # Synthetic clients request the same pages within one hour: bots at regular intervals, humans at random times.
    rng = random.Random(0)
    bots = {
        f"192.0.2.{n}": [step * (20 + n) + rng.randrange(3) for step in range(30)]
        for n in range(45)
    }
    humans = {f"10.0.0.{n}": sorted(rng.sample(range(2400), 30)) for n in range(200)}
    clients = (bots | humans).items()
    lines = [
        log_line(second, ip, agent=BROWSER)
        for ip, seconds in clients
        for second in seconds
    ]
    data_dir = write_tables(
        tmp_path,
        access_lines=enumerate(lines),
        block_entries=[("ip", ip) for ip in bots],
    )
    access_bot_detection(spark, data_dir, tmp_path / "runs")
    metrics = read_metrics(tmp_path / "runs")
    assert (
        metrics["held_out_listed"] >= 10
        and metrics["listed_recall"] >= 0.9
        and metrics["others_flagged"] == 0
    )
