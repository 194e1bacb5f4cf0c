"""Tests for reports with no reference SQL, cases the reference SQL cannot express, and physical plans."""

import logging
import random
from bisect import bisect_left, bisect_right

import pytest

from tests.tables import (
    log_line,
    make_message,
    physical_plan,
    record,
    rows_of,
    format_timestamp,
    write_tables,
)
from tillroll.functions.moments import DAY
from tillroll.plans import (
    accounts,
    kpis,
    marketing,
    messages,
    offsets,
    payments,
    web,
    words,
)


def test_approx_distinct_buyers_within_tolerance_for_day_week_and_all_time(
    spark, tmp_path
):
    buyers = {
        day: range(day * 3000, day * 3000 + size)
        for day, size in {0: 1, 1: 9000, 6: 40, 7: 6000, 30: 3}.items()
    }
    paid = [
        record(day * DAY, userid=str(user))
        for day, users in buyers.items()
        for user in users
    ] * 2
    ignored = [
        record(userid=""),
        record(userid=None),
        record(userid="unpaid", flag="0"),
        record(userid="x", fee=""),
    ]
    result = rows_of(
        accounts.approx_distinct_buyers(
            spark, write_tables(tmp_path, order_archive=paid + ignored)
        )
    )
    assert [row[:2] for row in result] == [
        (format_timestamp(day * DAY)[:8], 2 * len(users))
        for day, users in buyers.items()
    ]
    for day, (_, _, *estimates) in zip(buyers, result):
        exact = [
            len({user for d in buyers if start <= d <= day for user in buyers[d]})
            for start in (day, day - 6, 0)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_paid_fees_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(0)
    daily_fees = [
        [rng.randrange(-50, 10**6) for _ in range(40_000)],
        [2**62 + 1],
        [1, 2],
    ]
    records = [
        record(day * DAY, fee=str(fee))
        for day, fees in enumerate(daily_fees)
        for fee in fees
    ]
    records += [record(fee="5", flag="0"), record(fee="free")]
    expected = {
        format_timestamp(day * DAY)[:8]: sorted(fees)
        for day, fees in enumerate(daily_fees)
    } | {"all": sorted(sum(daily_fees, []))}
    result = rows_of(
        payments.approx_paid_fee_quantiles(
            spark, write_tables(tmp_path, order_archive=records)
        )
    )
    assert [row[:2] for row in result] == [
        (day, len(fees)) for day, fees in expected.items()
    ]
    for day, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in expected[day]
            assert bisect_left(expected[day], estimate) <= (quantile + 0.005) * count
            assert bisect_right(expected[day], estimate) >= (quantile - 0.005) * count


def test_page_rank_uses_only_internal_page_transitions(spark, tmp_path):
    def make_request(referer: str, path: str) -> str:
        return log_line(request=f"GET {path} HTTP/1.1", referer=referer)

    lines = [
        make_request("https://learn.example/?from=mail", "/cart?item=1"),
        make_request("https://learn.example/", "/cart"),
        make_request("https://learn.example/cart", "/cart"),
        make_request("https://learn.example.evil.example/", "/elsewhere"),
        log_line(request="-", referer="https://learn.example/junk"),
        None,
    ]
    ranks = rows_of(
        web.page_flow_rank(spark, write_tables(tmp_path, access_lines=enumerate(lines)))
    )
    assert ranks == [
        ("/", pytest.approx(1 / 2.85), 0),
        ("/cart", pytest.approx(1.85 / 2.85), 2),
    ]


def test_agent_families_count_every_request_by_day(spark, tmp_path):
    phone = "Lantern/3.0 (Phone; Orbit 14)"
    lines = [
        log_line(agent=phone),
        log_line(agent=phone.replace("3.0", "4.0")),
        log_line(DAY, agent=""),
        "junk",
        None,
    ]
    assert rows_of(
        web.access_agent_families(
            spark, write_tables(tmp_path, access_lines=enumerate(lines))
        )
    ) == [
        ("20240310", "Lantern", "Orbit", "Phone", 2),
        ("20240311", "Unknown", "Unknown", "Unknown", 1),
    ]


def test_counter_corrections_reconcile_with_offset_audit(spark, odd_tables):
    audit = (
        offsets.offset_commit_audit(spark, odd_tables)
        .filter("group_id = 'order_alerts'")
        .collect()
    )
    fees = (
        offsets.counter_corrections(spark, odd_tables, "order_alerts")
        .filter("counter_field = 'fee'")
        .collect()
    )
    assert (
        sum(row.counter_value for row in fees)
        == sum(row.missed_fee - row.extra_fee for row in audit)
        != 0
    )


def test_field_profile_counts_duplicate_key_once_using_last_value(spark, tmp_path):
    values = ['{"fee":"7","x":1,"fee":null}', '{"fee":null,"fee":""}']
    data_dir = write_tables(
        tmp_path, order_messages=[make_message(*args) for args in enumerate(values)]
    )
    profile_df = messages.message_field_profile(spark, data_dir).drop(
        "first_seen", "last_seen"
    )
    assert rows_of(profile_df) == [("fee", True, 2, 1, 1), ("x", False, 1, 0, 0)]


def test_word_blocklist_is_configurable_and_logs_removed_count(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, documents=[(1, "a X x x,")])
    with caplog.at_level(logging.INFO, "tillroll"):
        assert rows_of(words.blocklist_word_counts(spark, data_dir, ["x"])) == [
            ("a", 1),
            ("x,", 1),
        ]
    assert "removed 2 occurrences" in caplog.text


def test_request_blocklist_logs_removed_count(spark, tmp_path, caplog):
    lines = [log_line(ip="10.0.0.9"), log_line(ip="10.0.0.9", request="-"), log_line()]
    data_dir = write_tables(
        tmp_path, access_lines=enumerate(lines), block_entries=[("ip", "10.0.0.9")] * 2
    )
    with caplog.at_level(logging.INFO, "tillroll"):
        assert rows_of(web.access_top_paths(spark, data_dir)) == [
            ("20240310", 1, "/", 1, 1)
        ]
    assert "removed 2 requests" in caplog.text


def test_daily_kpis_parse_each_message_once_and_shuffle_once(spark, small_tables):
    plan = physical_plan(kpis.daily_kpis(spark, small_tables))
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<msg_value:string>" in plan


def test_sliding_kpis_read_three_columns_and_parse_each_timestamp_once(
    spark, small_tables
):
    plan = physical_plan(kpis.sliding_kpis(spark, small_tables))
    assert "ReadSchema: struct<order_time:string,fee:string,flag:string>" in plan
    assert sum("[0-9]{14}" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "query", [marketing.course_view_conversion, marketing.referrer_revenue_attribution]
)
def test_requests_are_parsed_once_and_never_joined_to_orders(
    spark, small_tables, query
):
    plan = physical_plan(query(spark, small_tables))
    assert plan.count("regexp_replace") == 1
    assert "Join" not in plan
    assert "EqualNullSafe(flag,1)" in plan
