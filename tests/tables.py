"""Test helpers for writing small input tables and inspecting query results."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Daylight saving time starts on this date in the test session's time zone.
MIDNIGHT = datetime(2024, 3, 10, tzinfo=UTC)

MESSAGE_FIELDS = ("time", "userid", "courseid", "fee", "flag", "orderid")


def timestamp_at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def format_timestamp(seconds: int) -> str:
    return f"{timestamp_at(seconds):%Y%m%d%H%M%S}"


def record(
    seconds: int = 0, userid="1", courseid="1", fee="10", flag="1", orderid="o1"
) -> tuple:
    """Build an order archive row with an event time ``seconds`` after ``MIDNIGHT``."""
    return format_timestamp(seconds), userid, courseid, fee, flag, orderid


def as_json(order: tuple) -> str:
    return json.dumps(
        {name: value for name, value in zip(MESSAGE_FIELDS, order) if value is not None}
    )


def make_message(
    offset: int, value: tuple | str | None, arrived: float = 0, partition: int = 0
) -> tuple:
    """Build a topic message row from an order record or a raw payload."""
    return (
        partition,
        offset,
        timestamp_at(arrived),
        str(offset),
        as_json(value) if isinstance(value, tuple) else value,
    )


def log_line(
    seconds=0,
    ip="10.0.0.1",
    user="-",
    request="GET / HTTP/1.1",
    status=200,
    size="5",
    referer="-",
    agent="A/1",
    zone=0,
) -> str:
    """Build a synthetic access log line. ``zone`` is the server's UTC offset in minutes."""
    local_time = timestamp_at(seconds).astimezone(timezone(timedelta(minutes=zone)))
    return f'{ip} - {user} [{local_time:%d/%b/%Y:%H:%M:%S %z}] "{request}" {status} {size} "{referer}" "{agent}"'


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet file in its directory."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f"_{uuid.uuid4().hex}"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_file,
    )
    temp_file.rename(table_dir / f"part{temp_file.name}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_write_plans(spark: SparkSession, path: str) -> list[str]:
    """Return the physical plans of the session's writes under ``path``, including operators Spark adds for the write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    return [plan for plan in plans if f"Arguments: file:{path}/" in plan]


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local-mode session."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()
