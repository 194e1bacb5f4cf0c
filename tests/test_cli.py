"""End-to-end tests for the CLI."""

import pytest

from tests.tables import (
    append_rows,
    log_line,
    make_message,
    record,
    rows_of,
    write_tables,
)
from tillroll.catalog import QUERIES, STREAM_JOBS
from tillroll.cli import build_parser, main
from tillroll.functions.moments import DAY
from tillroll.sources.tables import table_path


@pytest.fixture
def tillroll(spark):
    return lambda command: main(command.split(), spark)


def test_every_query_and_job_supports_help(capsys):
    parser = build_parser()
    commands = [["run", query.__name__] for query in QUERIES] + [
        ["stream", name] for name in STREAM_JOBS
    ]
    for command in [[], ["run"], ["stream"], *commands]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0
    assert "--batch-seconds" in capsys.readouterr().out


def test_run_passes_flags_as_query_parameters(spark, tillroll, tmp_path):
    data_dir = write_tables(tmp_path, order_archive=[record(0), record(3599)])
    tillroll(
        f"run tumbling_kpis --data {data_dir} --minutes 60 --output {tmp_path}/out"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        ("20240310000000", "20240310010000", 2, 2, 20)
    ]


def test_reads_flags_from_file(spark, tillroll, tmp_path):
    data_dir = write_tables(
        tmp_path, order_messages=[make_message(0, record(), arrived=630)]
    )
    (tmp_path / "flags").write_text(f"--data {data_dir}\n\n--graces 30 31  # seconds\n")
    tillroll(f"run late_loss_by_grace @{tmp_path}/flags --output {tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        (30, 1, 10, 1.0, 1),
        (31, 0, 0, 0.0, 0),
    ]


def test_published_and_generated_orders_increment_counters(spark, tillroll, tmp_path):
    existing = [("OrderCount2-20240310", "total", 5)]
    data_dir = write_tables(
        tmp_path, order_archive=[record()] * 3, counter_store=existing
    )
    stream_cmd = f"stream hash-counters --source {tmp_path}/topic --group counters --store {tmp_path}/store --once"
    tillroll(
        f"publish --source {table_path(data_dir, 'order_archive')} --target {tmp_path}/topic"
    )
    tillroll(f"{stream_cmd} --start-from {table_path(data_dir, 'counter_store')}")
    tillroll(f"generate --count 40 --target {tmp_path}/topic")
    tillroll(
        f"{stream_cmd} --start-from {table_path(data_dir, 'counter_store')} --strict"
    )
    tillroll(f"show --store {tmp_path}/store --output {tmp_path}/out")
    totals = spark.read.parquet(f"{tmp_path}/out").filter("counter_field = 'total'")
    assert sum(row.counter_value for row in totals.collect()) == 48


def test_daily_report_prints_database_table(tillroll, tmp_path, capsys):
    append_rows(tmp_path, "order_archive", [record(fee="123")])
    tillroll(
        f"daily-report --source {table_path(tmp_path, 'order_archive')} --target {tmp_path}/tables"
    )
    assert "|20240310|1|1|123|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_exports_landed_partition_for_batch_replay(spark, tillroll, tmp_path):
    append_rows(
        tmp_path,
        "order_messages",
        [make_message(0, record(fee="7")), make_message(1, record(DAY), arrived=DAY)],
    )
    tillroll(
        f"stream raw-landing --source {table_path(tmp_path, 'order_messages')} --store {tmp_path}/store --once"
    )
    replay_path = table_path(tmp_path / "replay", "order_messages")
    tillroll(
        f"export --table {tmp_path}/store/order_messages.parquet --days 20240310 --output {replay_path}"
    )
    tillroll(f"run daily_kpis --data {tmp_path}/replay --output {tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [("20240310", 1, 1, 7)]


def test_reports_run_on_compacted_landing_store(spark, tillroll, tmp_path):
    for offset in range(3):
        append_rows(
            tmp_path,
            "order_messages",
            [make_message(offset, record(fee="7"), arrived=offset // 2 * DAY)],
        )
        tillroll(
            f"stream raw-landing --source {tmp_path}/order_messages.parquet --store {tmp_path}/store --once"
        )
    tillroll(f"run daily_kpis --data {tmp_path}/store --output {tmp_path}/days")
    assert rows_of(spark.read.parquet(f"{tmp_path}/days")) == [("20240310", 3, 3, 21)]
    table_flags = f"--landed {tmp_path}/store --details {tmp_path}/details --report {tmp_path}/report"
    tillroll(f"refresh-report {table_flags} --output {tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        ("20240310", 3, 3, 21, 1.0, 1)
    ]


def test_web_traffic_reads_plain_text_log_directory(spark, tillroll, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(
        f"{log_line(status=500)}\njunk\n{log_line(59)}\n"
    )
    tillroll(
        f"stream web-traffic --access-lines {tmp_path}/logs --plain-text --store {tmp_path}/store --once"
    )
    tillroll(f"show --store {tmp_path}/store --output {tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [
        ("202403100000", 2, 0, 1, 10, 0.5)
    ]


def test_compact_preserves_result_and_lists_replaced_directories(
    spark, tillroll, tmp_path, capsys
):
    append_rows(tmp_path, "order_archive", [record()])
    for seed in (1, 2):
        tillroll(
            f"load-test --source {table_path(tmp_path, 'order_archive')} --target {tmp_path}/topic --seed {seed}"
        )
        tillroll(
            f"stream grain-figures --source {tmp_path}/topic --store {tmp_path}/store --once"
        )
    original_dirs = set(map(str, tmp_path.glob("store/*/_data/part=*")))
    tillroll(f"compact --store {tmp_path}/store")
    assert set(capsys.readouterr().out.split()) == original_dirs
    tillroll(f"show --store {tmp_path}/store --output {tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out").select("total")) == [(4,)] * 3
