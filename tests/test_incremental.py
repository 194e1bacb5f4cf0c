"""Test incremental jobs, including crash recovery. All malformed input is synthetic."""

import gzip
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.tables import (
    as_json,
    timestamp_at,
    append_rows,
    log_line,
    make_message,
    physical_plan,
    get_write_plans,
    record,
    rows_of,
    format_timestamp,
    write_tables,
)
from tillroll.definitions import sql_definition
from tillroll.functions.moments import DAY
from tillroll.loads import checked, landed, replay
from tillroll.operators.offsets import is_below_offset, lookup_partition_offset
from tillroll.plans.offsets import (
    consumer_lag,
    counter_corrections,
    offset_commit_audit,
)
from tillroll.sinks.table import Table
from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.sources.text_logs import to_access_lines, read_lines, stream_lines
from tillroll.sources.topic import FolderTopic
from tillroll.streaming.access_files import (
    AccessFileIngest,
    compute_daily_traffic,
    ingest_access_files,
)
from tillroll.streaming.landing import RawLanding
from tillroll.streaming.log_files import ingest_new_files
from tillroll.streaming.offset_counters import (
    OffsetCounters,
    stream_counters_from_saved_offsets,
)
from tillroll.streaming.resume import ResumingConsumer


def crash(*arguments):
    raise OSError("made-up crash")


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write input tables with a future-dated commit at offset 0 of partition 0 for the counter consumer group."""
    return write_tables(
        tmp_path / "input",
        offset_commits=[("order_counters", 0, 0, 0, timestamp_at(9000 * DAY))],
    )


@pytest.fixture
def consumer_inputs(spark, data_dir):
    return FolderTopic(table_path(data_dir, "order_messages")), read_table(
        spark, data_dir, "offset_commits"
    )


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    return tmp_path / "logs"


def test_counters_resume_from_edge_case_commits(spark, odd_tables):
    query = stream_counters_from_saved_offsets
    assert_matches_sql(query(spark, odd_tables), sql_definition(query), odd_tables)


@pytest.mark.parametrize("failing_table", ["counters", "commits"])
def test_offset_audit_is_clean_after_crash_recovery(
    spark, tmp_path, data_dir, consumer_inputs, failing_table
):
    append_rows(
        data_dir,
        "order_messages",
        [make_message(0, record()), make_message(7, record(), partition=1)],
    )
    job = OffsetCounters(spark, tmp_path / "store").catch_up(*consumer_inputs)
    append_rows(
        data_dir, "order_messages", [make_message(2, record()), make_message(3, "{")]
    )
    getattr(job, failing_table).append = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(*consumer_inputs)
    append_rows(
        data_dir,
        "order_messages",
        [make_message(5, record(flag="0")), make_message(8, record(), partition=1)],
    )
    job = OffsetCounters(spark, tmp_path / "store").catch_up(*consumer_inputs)
    versions = [table.version() for table in job.tables()]
    assert [
        table.version() for table in job.catch_up(*consumer_inputs).tables()
    ] == versions

    counters = {row.counter_field: row.counter_value for row in job.result().collect()}
    assert counters == {
        "total": 4,
        "success": 3,
        "fee": 30,
        "total00": 4,
        "success00": 3,
        "fee00": 30,
    }
    assert rows_of(job.bad_messages.read()) == [(0, 3, "{", "json")]
    # Partition 1 had no committed offset, so the message that predates the first run is intentionally skipped.
    assert rows_of(offset_commit_audit(spark, data_dir, job.commits.path)) == [
        ("order_counters", 0, 4, 0, 0, 0, 0),
        ("order_counters", 1, 1, 0, 1, 10, 0),
    ]
    assert [
        row.lag_messages
        for row in consumer_lag(spark, data_dir, job.commits.path).collect()
    ] == [0, 0]
    corrections = counter_corrections(spark, data_dir, commits=job.commits.path)
    assert ("OrderCount2-20240310", "total", 1) in rows_of(corrections)


@pytest.mark.parametrize("job_type", [ResumingConsumer, OffsetCounters])
def test_reports_out_of_order_offsets_across_files(
    spark, tmp_path, data_dir, consumer_inputs, caplog, job_type
):
    for offsets in ([0, 2, 4], [1, 3, 5]):
        append_rows(
            data_dir,
            "order_messages",
            [make_message(offset, record()) for offset in offsets],
        )
        job = job_type(spark, tmp_path / "store").catch_up(*consumer_inputs)
    assert job.passed_over == 2 and "2 messages came late" in caplog.text


def test_offset_filter_is_pushed_down_to_parquet_scan(
    spark, tmp_path, consumer_inputs, setting, capsys
):
    setting("spark.sql.maxMetadataStringLength", 2000)
    writer = (
        consumer_inputs[0]
        .stream(spark, {0: 5, 3: 2**40})
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    query.awaitTermination()
    query.explain()
    assert (
        f"GreaterThanOrEqual(msg_offset,{2**40})"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )


def test_offset_filter_comparisons_do_not_grow_with_partition_count(spark):
    df = spark.createDataFrame([(0, 0)], "partition_id bigint, msg_offset bigint")
    plan_40, plan_400 = (
        physical_plan(df.filter(is_below_offset(dict.fromkeys(range(n), 5))))
        for n in (40, 400)
    )
    assert plan_40.count("partition_id") == plan_400.count("partition_id")
    assert "from_json" not in plan_400


@pytest.mark.parametrize("partitions", [12, 13, 200])
def test_offset_range_codegen_stays_below_jit_method_size_limit(
    spark, consumer_inputs, capsys, partitions
):
    starts, ends = (dict.fromkeys(range(partitions), offset) for offset in (5, 2**40))
    consumer_inputs[0].read(spark).filter(
        is_below_offset(ends) & ~is_below_offset(starts)
    ).explain("codegen")
    assert (
        0
        < max(
            map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out))
        )
        < 8000
    )


@pytest.mark.parametrize(
    "partitions", [[], [7], range(50), [n**7 for n in range(-40, 40)]]
)
def test_looks_up_offset_by_partition(spark, partitions):
    offsets = {
        partition_id: 2**60 + index for index, partition_id in enumerate(partitions)
    }
    lookup_ids = [None, *sorted({*partitions, -3, 0, 51, 2**62})]
    messages = spark.createDataFrame(
        [(partition_id,) for partition_id in lookup_ids], "partition_id bigint"
    )
    actual = messages.select("partition_id", lookup_partition_offset(offsets))
    assert rows_of(actual) == [
        (partition_id, offsets.get(partition_id)) for partition_id in lookup_ids
    ]


def test_counters_resume_with_many_topic_partitions(spark, tmp_path):
    partitions = [n**3 for n in range(60)]
    query = stream_counters_from_saved_offsets
    messages = [
        make_message(n, record(fee=str(p + n)), partition=p)
        for p in partitions
        for n in range(7)
    ]
    commits = [
        ("order_counters", p, 0, p % 8, timestamp_at(0)) for p in partitions if p % 5
    ]
    data_dir = write_tables(tmp_path, order_messages=messages, offset_commits=commits)
    assert (
        assert_matches_sql(query(spark, data_dir), sql_definition(query), data_dir) > 0
    )


def test_refresh_loads_only_new_messages_and_recomputes_only_affected_days(
    spark, tmp_path, monkeypatch
):
    landing = RawLanding(spark, tmp_path / "landed")
    bad_date = ("20249999000000", *record()[1:])

    def land(*messages):
        landing.land(spark.createDataFrame(list(messages), SCHEMAS["order_messages"]))
        landing.messages.compact()

    def run_refresh() -> list[tuple]:
        report = landed.refresh_report(
            spark, tmp_path / "details", tmp_path / "report", landing.store
        )
        return rows_of(report.select("day", "total", "last_run"))

    land(
        make_message(0, record()),
        make_message(1, record(DAY)),
        make_message(2, bad_date),
        make_message(3, "{"),
    )
    assert run_refresh() == [("20240310", 1, 1), ("20240311", 1, 1), ("20249999", 1, 1)]
    land(make_message(4, record()), make_message(5, None))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(landed, "order_details", crash)
        run_refresh()
    land(make_message(6, ("not a day, hour", *record()[1:])), make_message(7, "[]"))
    expected = [
        ("20240310", 2, 2),
        ("20240311", 1, 1),
        ("20249999", 1, 1),
        ("not a da", 1, 2),
    ]
    assert run_refresh() == expected
    files = set(tmp_path.rglob("*"))
    assert run_refresh() == expected and set(tmp_path.rglob("*")) == files
    assert [
        row[1] for row in rows_of(Table(spark, tmp_path / "details_quarantine").read())
    ] == [3, 5, 7]


def test_refresh_picks_up_details_from_log_file_ingest(spark, tmp_path, logs):
    for name, day in (("first.log", 0), ("second.log", DAY)):
        (logs / name).write_text(as_json(record(day)))
        details = ingest_new_files(spark, str(logs), tmp_path / "store").details
        report = landed.refresh_report(spark, details.path, tmp_path / "report")
    assert rows_of(report) == [
        ("20240310", 1, 1, 10, 1.0, 1),
        ("20240311", 1, 1, 10, 1.0, 2),
    ]


def test_replay_repairs_only_unambiguous_messages_and_retries_without_duplicates(
    spark, tmp_path
):
    time_field = f'"Time":"{format_timestamp(0)}"'
    repairable = [
        f'{{{time_field},"fee":"x","FEE":" 7\\r\\n","Flag":1}}',
        as_json(record(fee="\t5", flag="0")),
    ]
    unrepairable = [
        f'{{{time_field},"fee":"7","Fee":null}}',
        f'{{{time_field},"fee":"7 7"}}',
        '{"Tİme":"20240310000000"}',
        "{",
        None,
    ]
    valid = f'{{"time":"{format_timestamp(0)}","fee":"1","flag":"1","FEE":"99"}}'
    values = [valid, *repairable, *unrepairable]
    data_dir = write_tables(
        tmp_path,
        order_messages=[
            make_message(offset, value) for offset, value in enumerate(values)
        ],
    )
    metrics = replay.RepairedMetrics(spark, tmp_path / "target")
    metrics.load(read_table(spark, data_dir, "order_messages"))
    metrics.quarantine.replace = crash
    with pytest.raises(OSError, match="made-up crash"):
        metrics.replay()
    with pytest.raises(checked.IncompleteLoadError):
        metrics.check(len(values))
    for _ in range(2):
        daily_metrics = replay.quarantine_repair_replay(
            spark, data_dir, tmp_path / "target"
        )
        assert rows_of(daily_metrics) == [("20240310", 3, 2, 8, 2, 7)]
    assert [row[2] for row in rows_of(metrics.recovered.read())] == repairable
    assert [row[3] for row in rows_of(metrics.quarantine.read())] == [
        "fee",
        "fee",
        "time",
        "json",
        "null",
    ]


def test_plain_text_logs_match_line_table_regardless_of_input_splits(
    spark, tmp_path, logs, setting
):
    lines = [
        log_line(second, request=f"GET /é/{second} HTTP/1.1") if second % 9 else ""
        for second in range(300)
    ]
    (logs / "a.log").write_text("\r\n".join(lines[:200]), "utf-8")
    (logs / "b.log.gz").write_bytes(gzip.compress("\n".join(lines[200:]).encode()))
    from_table = checked.access_log_ingest(
        spark, write_tables(tmp_path / "input", access_lines=enumerate(lines))
    )
    assert rows_of(
        checked.access_log_ingest(spark, str(logs), plain_text=True)
    ) == rows_of(from_table)
    setting("spark.sql.files.maxPartitionBytes", 3000)
    assert rows_of(to_access_lines(read_lines(spark, str(logs))).drop("file")) == list(
        enumerate(lines)
    )


def test_assigns_line_ids_by_file_and_position_without_shuffle(
    spark, logs, setting, written_plans
):
    # Spark assigns the largest splits first and packs small ones together, so tasks do not read in filename order.
    setting("spark.sql.files.maxPartitionBytes", 400)
    setting("spark.sql.files.openCostInBytes", 1)
    sizes = {"a": 3, "b": 200, "c": 0, "d": 1, "e": 90, "f": 7}
    files = {
        name: [f"{name} {n // 2}" if n % 5 else "" for n in range(size)]
        for name, size in sizes.items()
    }
    for name, lines in files.items():
        (logs / name).write_text("".join(f"{line}\n" for line in lines))
    numbered_lines = to_access_lines(read_lines(spark, str(logs)), first_id=10)
    expected = [
        (line, f"file:{logs}/{name}") for name, lines in files.items() for line in lines
    ]
    assert rows_of(numbered_lines) == [
        (line_id, *row) for line_id, row in enumerate(expected, 10)
    ]
    assert not re.search(
        r"\b(Exchange|Sort)\b", "".join([*written_plans, physical_plan(numbered_lines)])
    )


def test_access_lines_are_partitioned_by_day_without_sort(
    spark, tmp_path, logs, monkeypatch
):
    monkeypatch.setattr("tillroll.sinks.table.COMPACT_AT", 2)
    # The second file spans more day partitions than the per-task limit on concurrent output writers.
    files = {
        name: ["", *[log_line(day * DAY) for day in range(days)] * 2]
        for name, days in (("a", 3), ("b", 20))
    }
    for name, lines in files.items():
        (logs / name).write_text("\n".join(lines))
        job = ingest_access_files(spark, str(logs), tmp_path / "store")
    assert list(job.lines.writes_per_day().values()) == [1] * 21
    assert rows_of(read_table(spark, job.store, "access_lines")) == list(
        enumerate(files["a"] + files["b"])
    )
    assert (
        rows_of(job.lines.read(["20240311"]).select("log_line"))
        == [(log_line(DAY),)] * 4
    )
    assert ["Sort" in plan for plan in get_write_plans(spark, job.lines.path)] == [
        False
    ] * 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_access_store_compaction_does_not_sort_lines(spark, tmp_path, logs):
    for name in "ab":
        (logs / name).write_text(f"{log_line(user=name)}\n?")
        job = ingest_access_files(spark, str(logs), tmp_path / "store")
    before = [rows_of(table.read()) for table in job.tables()]
    job.compact()
    assert [rows_of(table.read()) for table in job.tables()] == before
    assert {
        writes for table in job.tables() for writes in table.writes_per_day().values()
    } == {1}
    assert ["Sort" in plan for plan in get_write_plans(spark, job.lines.path)] == [
        False
    ] * 3


def test_access_files_load_exactly_once_with_stable_ids_after_crash(
    spark, tmp_path, logs
):
    first_batch = [log_line(user="u"), "", log_line(DAY)]
    second_batch = [log_line(user="u", size="-"), log_line().replace("Mar", "Foo")]
    (logs / "b.log").write_text("\n".join(first_batch))
    job = ingest_access_files(spark, str(logs), tmp_path / "store")
    (logs / "a.log").write_text("\n".join(second_batch))
    job.lines.append = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream_lines(spark, str(logs)))
    job = AccessFileIngest(spark, tmp_path / "store").rehearse_stop(
        stream_lines(spark, str(logs))
    )
    versions = [table.version() for table in job.tables()]
    assert [
        table.version()
        for table in ingest_access_files(spark, str(logs), job.store).tables()
    ] == versions
    assert rows_of(read_table(spark, job.store, "access_lines")) == list(
        enumerate(first_batch + second_batch)
    )
    assert rows_of(job.result()) == [
        ("20240310", 2, 1, 1, 5),
        ("20240311", 1, 1, 0, 5),
        ("unreadable", 2, 0, 0, 0),
    ]
    assert rows_of(job.bad_lines.read().drop("log_line")) == [
        (1, f"file:{logs}/b.log", "no match"),
        (4, f"file:{logs}/a.log", "bad date"),
    ]


def test_recomputes_day_without_reading_or_parsing_stored_raw_lines(
    spark, tmp_path, logs, written_plans
):
    for user in ("u", "v"):
        written_plans.clear()
        (logs / f"{user}.log").write_text(log_line(user=user))
        job = ingest_access_files(spark, str(logs), tmp_path / "store")
    assert rows_of(job.result()) == [("20240310", 2, 1, 2, 10)]
    assert "".join(written_plans).count("regexp_replace(") == 1
    report_plan = written_plans[-1]
    assert job.lines.path in report_plan and "log_line" not in report_plan


@pytest.mark.parametrize("failing", ["bad_lines", "report"])
def test_edge_case_access_lines_are_counted_once_after_crash_and_compaction(
    spark, tmp_path, logs, failing
):
    # This request falls in the year 10000 in UTC, so it shares a partition with the unparseable lines.
    far_future = log_line(zone=-60).replace("09/Mar/2024", "31/Dec/9999")
    bad_date = log_line(ip="10.0.0.9", user="w").replace("Mar", "Foo")
    lines = [
        "",
        log_line(ip="", size="-"),
        bad_date,
        far_future,
        *[log_line(user="u")] * 2,
    ]
    (logs / "empty.log").touch()
    job = ingest_access_files(spark, str(logs), tmp_path / "store")
    assert [rows_of(table.read()) for table in job.tables()] == [[], [], []]
    for name in "ab":
        (logs / name).write_text("\n".join(lines))
        job.catch_up(stream_lines(spark, str(logs)))
    (logs / "c").write_text("\n".join(lines))
    getattr(job, failing).append = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream_lines(spark, str(logs)))
    job.lines.compact()
    job = ingest_access_files(spark, str(logs), job.store)
    stored_lines = read_table(spark, job.store, "access_lines")
    assert rows_of(stored_lines) == list(enumerate(lines * 3))
    expected = [
        ("+100000101", 3, 1, 0, 15),
        ("20240310", 9, 1, 1, 30),
        ("unreadable", 6, 0, 0, 0),
    ]
    assert (
        rows_of(job.result())
        == rows_of(compute_daily_traffic(stored_lines))
        == expected
    )
    assert rows_of(job.bad_lines.read()) == [
        (
            file_index * len(lines) + line_index,
            lines[line_index],
            f"file:{logs}/{name}",
            reason,
        )
        for file_index, name in enumerate("abc")
        for line_index, reason in ((0, "no match"), (2, "bad date"))
    ]


def test_backfills_missing_parsed_columns_once_and_counts_existing_lines(
    spark, tmp_path, logs
):
    old_lines = [log_line(user="u"), "", log_line(DAY)]
    new_lines = [log_line(ip="10.0.0.2", user="v"), "?"]
    (logs / "a.log").write_text("\n".join(old_lines))
    job = ingest_access_files(spark, str(logs), tmp_path / "store")
    job.lines.replace(job.lines.read().select("line_id", "log_line", "day"))
    (logs / "b.log").write_text("\n".join(new_lines))
    version = ingest_access_files(spark, str(logs), job.store).lines.version()
    assert ingest_access_files(spark, str(logs), job.store).lines.version() == version
    assert rows_of(read_table(spark, job.store, "access_lines")) == list(
        enumerate(old_lines + new_lines)
    )
    assert rows_of(job.result()) == [
        ("20240310", 2, 2, 2, 10),
        ("20240311", 1, 1, 0, 5),
        ("unreadable", 2, 0, 0, 0),
    ]
    assert [row[2] for row in rows_of(job.bad_lines.read())] == [
        f"file:{logs}/a.log",
        f"file:{logs}/b.log",
    ]
