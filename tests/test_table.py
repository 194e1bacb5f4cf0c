"""Tests for table sinks: atomic commits, idempotent batch replay, compaction and file cleanup."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.tables import physical_plan, rows_of
from tillroll.sinks import table as table_module
from tillroll.sinks.table import (
    BucketedTable,
    KeyedTable,
    SumTable,
    Table,
    collect_day_partitions,
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "day string, n bigint"
    ).coalesce(1)


def test_batch_replay_is_idempotent(spark, tmp_path, rows):
    for batch_id in (0, 1, 1):
        SumTable(spark, tmp_path, ["day"]).append(rows(("d", 5)), batch_id)
    assert rows_of(SumTable(spark, tmp_path, ["day"]).read()) == [("d", 10)]


def test_replay_without_batch_ids_double_counts(spark, tmp_path, rows):
    table = SumTable(spark, tmp_path, ["day"])
    for _ in (0, 1, 1):
        table.append(rows(("d", 5)))
    assert rows_of(table.read()) == [("d", 15)]


def test_rejects_batches_from_new_checkpoint(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    table.append(rows(("d", 1)), 3)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(rows(("d", 1)), 0)


def test_read_raises_before_first_commit(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


@pytest.mark.parametrize("by_day", [None, "day"])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, by_day):
    table = Table(spark, tmp_path, by_day)
    table.replace(rows(("20240101", 1)))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(
            rows(("20240101", 2)).filter(raise_error("made-up failure").isNull())
        )
    assert rows_of(table.read()) == [("20240101", 1)]
    table.replace(rows())
    assert rows_of(table.read()) == []


def test_table_is_seeded_only_once(spark, tmp_path, rows):
    table = SumTable(spark, tmp_path, ["day"])
    table.seed(rows(("d", 1), ("d", 2)))
    table.seed(rows(("d", 4)))
    assert rows_of(table.read()) == [("d", 3)]


def test_partitions_by_day_with_fallback_partition_for_invalid_dates(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path, by_day="day")
    table.append(
        rows(("20240101", 1), ("20240102", 2), ("../x", 3), ("20249999", 4), (None, 5))
    )
    assert sorted(path.name for path in tmp_path.glob("*/dt=*")) == [
        "dt=20240101",
        "dt=20240102",
        "dt=other",
    ]
    partition_df = table.read(["20240102"])
    assert rows_of(partition_df) == [("20240102", 2)]
    assert len(partition_df.inputFiles()) == 1
    assert ("../x", 3) in rows_of(table.read(collect_day_partitions(rows(("../x", 0)))))


def test_upsert_keeps_latest_value_even_if_null(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT", 2)
    table = KeyedTable(spark, tmp_path, ["day"])
    for batch_id, batch in enumerate(
        [[("a", 9), ("b", 9), ("c", 9)], [("a", 5), ("b", None)], [("a", 1)]]
    ):
        table.upsert(rows(*batch), batch_id)
    assert rows_of(table.read()) == [("a", 1), ("b", None), ("c", 9)]


def test_compaction_merges_small_writes_into_one_file_and_preserves_sums(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AT", 2)
    table = SumTable(spark, tmp_path, ["day"])
    table.append(rows(("d", 1)), 0)
    snapshot_df = table.read()
    for batch_id in range(1, 8):
        table.append(rows(("d", 1)), batch_id)
    assert rows_of(table.read()) == [("d", 8)]
    assert len(table.read().inputFiles()) == 1
    assert table.last_batch() == 7
    assert rows_of(snapshot_df) == [("d", 1)]


def test_tiered_compaction_merges_writes_of_any_size_without_full_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AT", 3)
    table = Table(spark, tmp_path)
    live_write_counts = []
    sizes = [10 ** (batch_id % 7) for batch_id in range(13)]
    for batch_id, size in enumerate(sizes):
        table.append(spark.range(size), batch_id)
        live_write_counts.append(table.writes_per_day()[""])
    assert live_write_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert table.read().count() == sum(sizes)


@pytest.mark.parametrize("by_day", [None, "day"])
def test_direct_parquet_read_fails_instead_of_returning_stale_rows(
    spark, tmp_path, rows, by_day
):
    for _ in range(2):
        Table(spark, tmp_path, by_day).replace(rows(("20240101", 1)))
    with pytest.raises(Exception, match="README"):
        spark.read.schema("day string, n bigint").parquet(str(tmp_path)).collect()


def test_reading_increments_as_plain_table_requires_compaction(spark, tmp_path, rows):
    table = SumTable(spark, tmp_path, ["day"])
    for batch_id in range(2):
        table.append(rows(("d", 1)), batch_id)
    with pytest.raises(ValueError, match="only its job can merge"):
        Table(spark, tmp_path).read()
    table.compact()
    assert rows_of(Table(spark, tmp_path).read()) == [("d", 2)]


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path, rows):
    table = BucketedTable(
        spark,
        tmp_path,
        "day",
        4,
        lambda df: df.groupBy("day").agg(F.max("n").alias("n")),
    )
    for batch_id in range(2):
        table.append(rows(*[(f"é{key}", batch_id) for key in range(40)]), batch_id)
    assert rows_of(table.find("é7")) == [("é7", 1)]
    assert (len(table.find("é7").inputFiles()), len(table.read().inputFiles())) == (
        2,
        8,
    )


def test_compaction_leaves_one_write_per_day_and_preserves_its_latest_batch_id(
    spark, tmp_path, rows
):
    table = SumTable(spark, tmp_path, ["day"], by_day="day")
    table.append(rows(("20240101", 1), ("20240102", 1)), 0)
    table.append(rows(("20240101", 2)), 1)
    assert table.writes_per_day() == {"20240101": 2, "20240102": 1}
    replaced_dirs = sorted(map(str, tmp_path.glob("_data/dt=20240101/part=*")))
    table.compact()
    assert table.writes_per_day() == {"20240101": 1, "20240102": 1}
    assert table.leftovers() == replaced_dirs
    assert table.days_changed_after(0) == {"20240101"}
    assert "Exchange" not in physical_plan(table.read())
    assert rows_of(table.read()) == [("20240101", 3), ("20240102", 1)]


def test_cleanup_removes_only_replaced_dirs_created_by_same_writer(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "READER_GRACE_SECONDS", 0)
    (tmp_path / "notes.txt").write_text("not the table's")
    Table(spark, tmp_path).replace(rows(("d", 1)))
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(spark, tmp_path)
    table.replace(rows(("d", 2)))
    table.replace(rows(("d", 3)))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("_data/part=*"))) == 2
    assert rows_of(table.read()) == [("d", 3)]
