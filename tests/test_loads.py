"""Test the output of batch jobs, including after reruns and failures."""

import json
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import ArithmeticException

from tests.tables import (
    MESSAGE_FIELDS,
    log_line,
    make_message,
    record,
    rows_of,
    write_tables,
)
from tillroll.functions.moments import DAY
from tillroll.loads import checked, publish, repair, reports, strict
from tillroll.operators.orders import (
    filter_valid_orders,
    parse_messages,
    filter_timestamped_orders,
)
from tillroll.sinks.database import CatalogDatabase, open_database
from tillroll.sinks.table import Table
from tillroll.sources.generator import FIELD_LIMITS, generate_orders
from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.sources.topic import FolderTopic


def create_archive_df(spark, *records):
    return spark.createDataFrame(list(records), SCHEMAS["order_archive"])


def test_union_of_valid_and_quarantined_messages_equals_input(
    spark, odd_tables, tmp_path
):
    messages = read_table(spark, odd_tables, "order_messages")
    load = checked.load_messages(messages, tmp_path)
    assert rows_of(load.good.union(load.quarantine.drop("reason"))) == rows_of(messages)
    assert load.reasons.keys() == {"null", "json", "time", "fee"}


def test_request_load_quarantines_unparseable_lines_and_is_idempotent(spark, tmp_path):
    bad_date = log_line().replace("10/Mar", "31/Apr")
    lines = spark.createDataFrame(
        enumerate([log_line(), None, bad_date]), SCHEMAS["access_lines"]
    )
    for _ in range(2):
        load = checked.load_requests(lines, tmp_path)
        assert rows_of(load.good.select("line_id", "day")) == [(0, "20240310")]
        assert rows_of(load.quarantine) == [
            (1, None, "no match"),
            (2, bad_date, "bad date"),
        ]
    assert (tmp_path / "requests" / "_data" / "dt=20240310").is_dir()


def test_load_fails_when_rows_are_dropped(spark, tmp_path, monkeypatch):
    original_order_details = checked.order_details
    monkeypatch.setattr(
        checked,
        "order_details",
        lambda records: original_order_details(records).distinct(),
    )
    with pytest.raises(checked.IncompleteLoadError):
        checked.load_order_details(
            create_archive_df(spark, record(), record()), tmp_path
        )


@pytest.fixture(params=["jdbc", "catalog"])
def database(request, spark, tmp_path):
    yield (
        open_database(spark, tmp_path)
        if request.param == "jdbc"
        else CatalogDatabase(tmp_path)
    )
    spark.sql(f"drop table if exists {reports.REPORT_TABLE}")


def test_failed_report_leaves_database_table_unchanged(spark, tmp_path, database):
    reports.publish_daily_report(create_archive_df(spark, record()), tmp_path, database)
    with pytest.raises(ArithmeticException):
        reports.publish_daily_report(
            create_archive_df(spark, *[record(fee=str(2**62))] * 2), tmp_path, database
        )
    assert rows_of(database.read(spark, reports.REPORT_TABLE)) == [
        ("20240310", 1, 1, 10, 1.0)
    ]


def test_daily_report_overwrites_database_table(spark, tmp_path, database):
    reports.publish_daily_report(
        create_archive_df(spark, record(), record(-DAY)), tmp_path, database
    )
    records = create_archive_df(spark, record(), record(flag="0"), record(fee="free"))
    assert rows_of(reports.publish_daily_report(records, tmp_path, database)) == [
        ("20240310", 2, 1, 10, 0.5)
    ]
    assert rows_of(Table(spark, tmp_path / "quarantine").read()) == [
        (*record(fee="free"), "fee")
    ]


def test_reruns_and_failed_upserts_preserve_finalized_days(spark, tmp_path):
    report = reports.DailyReport(spark, tmp_path)
    provisional = filter_valid_orders(create_archive_df(spark, record(), record(DAY)))
    final = filter_valid_orders(create_archive_df(spark, record(fee="3")))
    report.write_provisional(provisional)
    report.write_final(final)
    report.write_final(final)
    report.write_provisional(provisional)
    with pytest.raises(ArithmeticException):
        report.write_final(
            filter_valid_orders(
                create_archive_df(spark, *[record(DAY, fee=str(2**62))] * 2)
            )
        )
    assert rows_of(report.read()) == [
        ("20240310", "archive", 1, 1, 3),
        ("20240311", "topic", 1, 1, 10),
    ]


def test_counter_rebuild_is_idempotent(spark, odd_tables, tmp_path):
    first_result = rows_of(
        repair.counter_rebuild_from_archive(spark, odd_tables, tmp_path)
    )
    assert (
        rows_of(repair.counter_rebuild_from_archive(spark, odd_tables, tmp_path))
        == first_result
    )


def test_reconciliation_stores_unmatched_records_with_their_source(spark, tmp_path):
    matched = record(userid=None)
    archive_only = record(fee="010")
    topic_only = record(fee="10")
    data_dir = write_tables(
        tmp_path,
        order_archive=[matched, archive_only, archive_only],
        order_messages=[make_message(0, matched), make_message(1, topic_only)],
    )
    repair.archive_topic_reconcile(spark, data_dir, tmp_path / "one-sided")
    assert rows_of(Table(spark, tmp_path / "one-sided").read()) == [
        (*archive_only, "archive"),
        (*topic_only, "topic"),
    ]


def test_strict_load_rejects_entire_partition_hour_with_invalid_message(
    spark, tmp_path
):
    messages = [
        make_message(0, record()),
        make_message(1, "{", 3599),
        make_message(2, record(), 3600),
        make_message(0, record(), 0, 1),
    ]
    strict.strict_order_load(
        spark, write_tables(tmp_path, order_messages=messages), tmp_path
    )
    written = Table(spark, tmp_path / "records").read()
    assert rows_of(written) == [
        (0, "2024031001", 2, *record()),
        (1, "2024031000", 0, *record()),
    ]


def test_published_messages_have_sequential_keys_and_round_trip(
    spark, odd_shop, odd_tables
):
    keys, values = zip(*publish.order_message_publish(spark, odd_tables).collect())
    assert sorted(keys) == sorted(map(str, range(len(odd_shop["order_archive"]))))
    records = [tuple(map(json.loads(value).get, MESSAGE_FIELDS)) for value in values]
    assert sorted(records, key=repr) == sorted(odd_shop["order_archive"], key=repr)


def test_messages_serialize_as_compact_json_with_minimal_escaping(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_archive=[(None,) * 6, ("t", '"\\/\n\x1f\x7f🎓 ', None, "", "1", "o")],
    )
    assert [
        value for _, value in rows_of(publish.order_message_publish(spark, data_dir))
    ] == [
        "{}",
        '{"time":"t","userid":"\\"\\\\/\\n\\u001F\x7f🎓 ","fee":"","flag":"1","orderid":"o"}',
    ]


def test_folder_topic_continues_offsets_across_publishes(spark, tmp_path):
    source = table_path(
        write_tables(tmp_path, order_archive=[record(), record()]), "order_archive"
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        publish.publish_archive(spark, source, topic)
    assert rows_of(topic.read(spark).select("msg_offset", "msg_key")) == [
        (0, "0"),
        (1, "1"),
        (2, "0"),
        (3, "1"),
    ]


def test_generated_orders_are_valid_deterministic_and_cover_field_ranges(spark):
    orders = filter_timestamped_orders(
        generate_orders(spark, 20_000, start=0)
    ).toPandas()
    assert len(orders) == orders.orderid.nunique() == 20_000
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", orderid)
        for orderid in orders.orderid
    )
    assert (orders.moment.min(), orders.moment.max()) == (0, 999)
    for name, limit in FIELD_LIMITS.items():
        assert set(orders[name]) == set(map(str, range(limit)))
    assert (
        rows_of(generate_orders(spark, 9, 0))
        == rows_of(generate_orders(spark, 50, 0))[:9]
    )
    assert rows_of(generate_orders(spark, 9, 0)) != rows_of(
        generate_orders(spark, 9, 0, seed=1)
    )


def test_load_test_scales_real_order_rate_with_valid_synthetic_orders(
    spark, odd_tables
):
    messages = publish.order_load_test(spark, odd_tables, factor=3)
    synthetic = parse_messages(messages).toPandas()
    real = filter_timestamped_orders(
        read_table(spark, odd_tables, "order_archive")
    ).toPandas()
    assert sorted(synthetic.order_time) == sorted(list(real.order_time) * 3)
    assert synthetic.reason.isna().all()
    assert not set(synthetic.userid) & set(real.userid)
    arrivals = [
        row[1]
        for row in rows_of(
            messages.selectExpr("bigint(msg_key)", "unix_seconds(arrived_at)")
        )
    ]
    assert arrivals == sorted(list(real.moment) * 3)
    assert (
        len(synthetic)
        == synthetic.msg_key.nunique()
        == len(set(synthetic.orderid) - set(real.orderid))
    )
    assert rows_of(publish.order_load_test(spark, odd_tables, factor=3)) == rows_of(
        messages
    )


def test_paced_load_test_publishes_batches_on_schedule_and_caps_idle_gaps(
    spark, tmp_path, monkeypatch
):
    clock, batches = SimpleNamespace(now=0.0), []
    clock.monotonic, clock.sleep = lambda: clock.now, lambda seconds: setattr(
        clock, "now", clock.now + seconds
    )
    monkeypatch.setattr(publish, "time", clock)
    topic = SimpleNamespace(
        publish=lambda messages: batches.append((clock.now, messages.count()))
    )
    source = table_path(
        write_tables(tmp_path, order_archive=map(record, [0, 4, 20, DAY])),
        "order_archive",
    )
    publish.publish_load_test(spark, source, topic, factor=3, speed=2)
    assert batches == [(0, 6), (10, 3), (40, 3)]
