"""Tests for exactly-once output when tasks fail mid-write and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from tests.tables import rows_of
from tillroll.session import materialize
from tillroll.sinks.database import open_database
from tillroll.sinks.table import Table

ROWS = [(number,) for number in range(6000)]


@pytest.fixture
def flaky_rows(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return spark.range(0, len(ROWS), numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )


def test_materialize_writes_rows_exactly_once_on_task_retry(flaky_rows):
    assert rows_of(materialize(flaky_rows)) == ROWS


def test_table_append_writes_rows_exactly_once_on_task_retry(
    spark, tmp_path, flaky_rows
):
    table = Table(spark, tmp_path)
    table.append(flaky_rows, batch_id=0)
    assert rows_of(table.read()) == ROWS


def test_database_deduplicates_rows_committed_twice(spark, tmp_path, flaky_rows):
    database = open_database(spark, tmp_path)
    database.replace("numbers", flaky_rows.union(flaky_rows), column_types="id BIGINT")
    assert rows_of(database.read(spark, "numbers")) == ROWS
