"""Base classes for streaming jobs: startup, checkpointing, recovery and invalid message handling.

A job keeps its tables and its checkpoint in a single store directory. Spark commits a batch to the checkpoint only
after the job has written its output, and table writes are idempotent per batch, so a failure at any point
neither loses nor duplicates rows. No job uses a watermark, so late messages are never dropped.
"""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.files import Folder
from tillroll.functions.moments import MINUTE_CHARS
from tillroll.operators.orders import parse_messages, validate_event_time
from tillroll.session import new_scratch_path, scratch_scope
from tillroll.sinks.table import Table

log = logging.getLogger(__name__)

DEFAULT_BATCH_SECONDS = 5

# In an unsorted write, a task that reaches this many day partitions sorts its remaining rows instead of opening more.
OPEN_DAYS = 16

_OWNER_FILE = "_job.json"

# Default Spark config for streaming jobs. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # A batch is cached for only a few seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Each task caches its partition as a single block, which is several times larger than its input on disk.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Keep state on executor disks and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BadMessageError(Exception):
    """Raised when a job in strict mode encounters an invalid message."""


class InjectedFailure(Exception):
    """Raised to simulate a crash between writing a batch's output and committing it to the checkpoint."""


class StreamJob(ABC):
    """A streaming query that writes each micro-batch to tables in the ``store`` directory."""

    output_mode = "append"

    # Constructor parameters that the stored data depends on. They cannot change after a store's first run.
    fixed_settings: Sequence[str] = ()

    # Whether ``write_batch`` reads its batch more than once, which makes it worth caching.
    reuses_batch = True

    # Whether the prepared stream aggregates or joins in Spark's state store.
    keeps_state = False

    # Whether orders require a valid event time. If so, those without one are rejected with the reason ``moment``.
    needs_moment = False

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = str(store).rstrip("/")

    @abstractmethod
    def prepare(self, *inputs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams and tables. Called on each start."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result. Safe to read from any process while the job runs."""

    def start(
        self, *inputs: DataFrame, batch_seconds: float = DEFAULT_BATCH_SECONDS
    ) -> StreamingQuery:
        """Resume from the saved progress and run in the background until the query is stopped."""
        return self._start(
            inputs, self._run_batch, processingTime=f"{batch_seconds} seconds"
        )

    def catch_up(self, *inputs: DataFrame) -> Self:
        """Resume from the saved progress, process all available data, then stop."""
        self._start(inputs, self._run_batch, availableNow=True).awaitTermination()
        return self

    def rehearse_stop(self, *inputs: DataFrame) -> Self:
        """Simulate a worst-case crash: write the next batch, then fail before it is committed to the checkpoint."""

        def write_and_fail(batch: DataFrame, batch_id: int) -> None:
            self._run_batch(batch, batch_id)
            failed_batch_ids.append(batch_id)
            raise InjectedFailure(
                f"stopped on purpose after the output of batch {batch_id}"
            )

        failed_batch_ids: list[int] = []
        try:
            self._start(inputs, write_and_fail, availableNow=True).awaitTermination()
        except StreamingQueryException:
            if not failed_batch_ids:
                raise
        return self

    def tables(self) -> list[Table]:
        """Return the tables in the job's store."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def compact(self) -> None:
        """Compact each table. The job must be stopped, and nothing else may write with its session."""
        for table in self.tables():
            table.compact()

    def checkpoint_path(self) -> str:
        """Return the checkpoint location for the job's progress and state."""
        return f"{self.store}/_checkpoint"

    def _start(
        self,
        inputs: Sequence[DataFrame],
        sink: Callable[[DataFrame, int], None],
        **trigger,
    ) -> StreamingQuery:
        self._claim_store()
        writer = (
            self.prepare(*inputs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(sink)
            .trigger(**trigger)
        )
        with _session_defaults(self.spark, STREAM_DEFAULTS):
            return writer.option("checkpointLocation", self.checkpoint_path()).start()

    def _claim_store(self) -> None:
        """Record the store's owner. Reject a store from another job or other settings, as its data is incompatible."""
        owner = {
            "job": type(self).__name__,
            "settings": {name: getattr(self, name) for name in self.fixed_settings},
        }
        folder = Folder(self.spark, self.store)
        if not folder.exists(_OWNER_FILE):
            folder.create_text(_OWNER_FILE, json.dumps(owner))
        elif (existing_owner := read_store_owner(self.spark, self.store)) != owner:
            raise ValueError(
                f"{self.store} belongs to {existing_owner}, not to {owner}; use a new store"
            )

    def _parsed(
        self, messages: DataFrame, ids: Sequence[str], time_chars: int = MINUTE_CHARS
    ) -> DataFrame:
        records = parse_messages(messages, ids, time_chars)
        return validate_event_time(records) if self.needs_moment else records

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope(self.spark), self._held(batch) as persisted_batch:
            self.write_batch(persisted_batch, batch_id)
        log.info(
            "%s: stored batch %d in %.1f s",
            self.store,
            batch_id,
            time.monotonic() - start_time,
        )

    @contextmanager
    def _held(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Cache or materialize the batch as needed, so that multiple outputs do not re-read and re-parse it."""
        if self.keeps_state:
            # State is updated only when the batch is fully consumed, which must happen once even on a replay.
            path = new_scratch_path(self.spark, "changes")
            batch.write.parquet(path)
            yield self.spark.read.schema(batch.schema).parquet(path)
            return
        if self.reuses_batch:
            batch.persist()
        try:
            yield batch
        finally:
            batch.unpersist()


class OrderJob(StreamJob):
    """Base class for order topic jobs that account for every message.

    Invalid messages go to the dead-letter table ``bad_messages`` with a reason. A ``strict`` job fails instead,
    before writing any output for that batch.
    """

    ids: Sequence[str] = ()
    time_chars = MINUTE_CHARS

    def __init__(self, spark: SparkSession, store: str, strict: bool = False):
        super().__init__(spark, store)
        self.strict = strict
        self.bad_messages = Table(spark, f"{self.store}/bad_messages")

    @abstractmethod
    def write_records(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch's valid records, as parsed and optionally transformed by ``prepare``."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        parsed = self._parsed(messages, self.ids, self.time_chars)
        return parsed.withColumn(
            "msg_value", when(isnotnull("reason"), col("msg_value"))
        ).drop("msg_key")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        invalid = batch.filter(isnotnull("reason")).select(
            "partition_id", "msg_offset", "msg_value", "reason"
        )
        if not self.strict:
            self.bad_messages.append(invalid, batch_id)
        elif (
            first := invalid.orderBy("partition_id", "msg_offset")
            .drop("msg_value")
            .first()
        ):
            raise BadMessageError(
                f"bad {first.reason} in partition {first.partition_id} at offset {first.msg_offset}"
            )
        self.write_records(batch.filter(isnull("reason")), batch_id)


class StatefulOrderJob(StreamJob):
    """Base class for stateful aggregations over the order topic. Each micro-batch contains the updated groups.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task. Invalid messages are excluded
    and counted in the query's progress reports, under the observed metric ``messages``.
    """

    output_mode = "update"
    keeps_state = True
    ids: Sequence[str] = ()

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Build the streaming aggregation from the parsed messages, both valid and invalid."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return self.aggregate(observe_message_counts(self._parsed(messages, self.ids)))


def observe_message_counts(records: DataFrame) -> DataFrame:
    """Add ``received`` and ``bad`` counts to the query's progress reports as the observed metric ``messages``."""
    return records.observe(
        "messages", count("*").alias("received"), count("reason").alias("bad")
    )


def read_store_owner(spark: SparkSession, store: str) -> dict:
    """Return the class name of the ``job`` that first ran on a store, and its fixed ``settings``."""
    folder = Folder(spark, store)
    if not folder.exists(_OWNER_FILE):
        raise FileNotFoundError(f"no job has run on {store}")
    return json.loads(folder.read_text(_OWNER_FILE))


def preview(stream: DataFrame, rows: int = 10, **trigger) -> StreamingQuery:
    """Print the first rows of each batch to inspect a source.

    Avoids Spark's console sink, which would collect the whole batch to the driver.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batch.show(rows, truncate=200)
    ).trigger(**trigger)
    return writer.option(
        "checkpointLocation", new_scratch_path(stream.sparkSession, "preview")
    ).start()


@contextmanager
def written_unsorted(table: Table, spark: SparkSession) -> Iterator[Table]:
    """Yield a copy of a day-partitioned table, bound to ``spark``, that writes and compacts with one open file per day.

    Tasks then buffer rows compressed, instead of uncompressed in a sort. Concurrent writers are a session-level
    setting, so no other thread may write with ``spark`` meanwhile. A micro-batch's session meets this requirement.
    """
    session_table = copy(table)
    session_table.spark = spark
    with _session_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DAYS)}
    ):
        yield session_table


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
