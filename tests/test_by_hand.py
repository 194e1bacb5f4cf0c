"""Test report queries on small inputs against manually calculated results."""

import pytest

from tests.tables import (
    timestamp_at,
    log_line,
    make_message,
    record,
    rows_of,
    write_tables,
)
from tillroll.functions.moments import DAY, WEEK
from tillroll.plans import accounts, counters, courses, kpis, messages, payments, web

COUNTERS = [
    ("OrderCount2-d", "total", 4),
    ("OrderCount2-d", "total09", 4),
    ("OrderCount2-d", "total10", 0),
    ("OrderCount2-d", "success", 1),
    ("OrderCount2-d", "success10", 1),
    ("OrderCount2-d", "fee09", 70),
    ("OrderCount2-d", "total9", 99),
    ("OrderCount2-d", "Fee", 99),
    ("OrderCount-d", "", 2),
    ("Sessions-d", "total", 99),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows_of(
        query(spark, write_tables(tmp_path, **tables))
    )


def make_topic_rows(*arrivals: tuple[tuple | str | None, float]) -> list[tuple]:
    return [
        make_message(offset, value, arrived)
        for offset, (value, arrived) in enumerate(arrivals)
    ]


def test_counter_hash_readback(run):
    assert run(counters.counter_hash_readback, counter_store=COUNTERS) == [
        ("d", "09", 4, None, 70, None),
        ("d", "10", 0, 1, None, None),
        ("d", "all", 4, 1, None, 0.25),
    ]


def test_counter_store_audit(run):
    assert run(counters.counter_store_audit, counter_store=COUNTERS) == [
        ("d", "fee", None, 70, None, False),
        ("d", "success", 1, 1, 2, False),
        ("d", "total", 4, 4, None, True),
    ]


def test_frequent_course_bundles(run):
    baskets = ["abc"] * 5 + ["ab", "abb"] + ["ad"] * 4 + ["e"] * 9
    paid = [
        record(userid=str(user), courseid=course)
        for user, basket in enumerate(baskets)
        for course in basket
    ]
    unpaid = record(userid="0", courseid="d", flag="0")
    assert run(courses.frequent_course_bundles, order_archive=[*paid, unpaid]) == [
        (["a", "b"], 2, 7, 0.35),
        (["a", "b", "c"], 3, 5, 0.25),
        (["a", "c"], 2, 5, 0.25),
        (["b", "c"], 2, 5, 0.25),
    ]


def test_buyer_cohort_retention(run):
    # Day 0 in the test data is a Sunday.
    orders = [
        record(0, "a"),
        record(0, "a"),
        record(DAY - 1, "b"),
        record(DAY, "a", fee="5"),
        record(DAY + WEEK, "b"),
    ]
    orders += [record(0, "c", flag="0"), record(DAY, "c"), record(0, "")]
    assert run(accounts.buyer_cohort_retention, order_archive=orders) == [
        ("20240304", 0, 2, 30, 1.0),
        ("20240304", 1, 1, 5, 0.5),
        ("20240304", 2, 1, 10, 0.5),
        ("20240311", 0, 1, 10, 1.0),
    ]


def test_payment_delay_by_day(run):
    delays = {"at once": 0, "a": 10, "b": 20, "c": 50, "next day": DAY}
    placed = [record(flag="0", orderid=order_id) for order_id in [*delays, "never", ""]]
    paid = [
        record(delay + lag, orderid=order_id)
        for order_id, delay in delays.items()
        for lag in (0, 0, 7)
    ]
    assert run(
        payments.payment_delay_by_day,
        order_archive=[*placed, *paid, record(DAY, orderid="z")],
    ) == [
        ("20240310", 6, 1, 4, 1, 21620.0, 35.0),
        ("20240311", 1, 1, 0, 0, None, None),
    ]


def test_arrival_delay_profile(run):
    arrivals = [
        (record(1), 0.5),
        (record(), 5.9),
        (record(), 6),
        (record(), 601),
        (record(-DAY), 1),
        ("{", 0),
    ]
    actual = run(
        messages.arrival_delay_profile,
        order_messages=make_topic_rows(*arrivals, (record(), DAY)),
    )
    assert actual == [
        ("20240310", 5, 1, 3, 2, 1, 6, 86401, 86401),
        ("20240311", 1, 0, 1, 1, 0, 86400, 86400, 86400),
    ]


def test_late_day_restatements(run):
    arrivals = [
        (record(), -1),
        (record(flag="0"), 0),
        (record(), DAY - 1),
        (record(fee="7"), 3 * DAY),
        (None, 0),
    ]
    assert run(
        messages.late_day_restatements, order_messages=make_topic_rows(*arrivals)
    ) == [
        ("20240310", "20240309", 1, 1, 1, 10),
        ("20240310", "20240310", 2, 3, 2, 20),
        ("20240310", "20240313", 1, 4, 3, 27),
    ]


def test_micro_batch_paid_fee(run):
    def query_with_epoch_seconds(spark, data_dir):
        return kpis.micro_batch_paid_fee(spark, data_dir).selectExpr(
            "bigint(batch_start)", "day", "success", "fee"
        )

    date_only_record = ("20240310", *record(fee="3")[1:])
    arrivals = [
        (record(), 0),
        (date_only_record, 4.999),
        (record(-DAY, flag="0"), 2),
        (record(), 5),
    ]
    start = timestamp_at(0).timestamp()
    assert run(query_with_epoch_seconds, order_messages=make_topic_rows(*arrivals)) == [
        (start, "20240309", 0, 0),
        (start, "20240310", 2, 13),
        (start + 5, "20240310", 1, 10),
    ]


def test_topic_peak_batches(run):
    arrivals = [("a", 0), (None, 1), ("é", 4.9), ("0123456789", 5), ("", DAY)]
    actual = run(messages.topic_peak_batches, order_messages=make_topic_rows(*arrivals))
    assert actual == [("20240310", 4, 13, 2, 3, 10), ("20240311", 1, 0, 1, 1, 0)]


def test_checkout_funnel(run):
    visits = {
        "whole way past midnight": [
            (-1, "/course/7?from=mail"),
            (1799, "/cart"),
            (1800, "/"),
            (3600, "/checkout"),
        ],
        "whole way in a second": [
            (0, "/cart"),
            (0, "/course/7"),
            (0, "/cart"),
            (0, "/checkout"),
            (0, "/cart"),
        ],
        "carts around the rest": [
            (0, "/cart"),
            (1, "/course/7"),
            (2, "/checkout"),
            (3, "/cart"),
        ],
        "too long a pause": [(0, "/course/7"), (1801, "/cart"), (1802, "/checkout")],
        "no course page": [
            (DAY, "/course/"),
            (DAY, "/course/7/reviews"),
            (DAY, "/cart"),
            (DAY, "/checkout"),
        ],
    }
    steps = [(name, *step) for name, visit in visits.items() for step in visit]
    lines = [
        log_line(second, request=f"GET {path} HTTP/1.1", agent=name)
        for name, second, path in steps
    ]
    assert run(
        web.checkout_funnel, access_lines=enumerate([*lines, log_line(ip="")])
    ) == [
        ("20240309", 1, 1, 1, 1, 1.0),
        ("20240310", 4, 3, 2, 1, 1 / 3),
        ("20240311", 1, 0, 0, 0, None),
    ]
