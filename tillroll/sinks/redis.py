"""Mirrors counters to Redis for dashboards. Requires the ``redis`` package on the executors."""

from collections.abc import Callable
from functools import partial
from itertools import batched
from typing import Any, Self

from pyspark.sql import DataFrame

PIPELINE_BATCH_SIZE = 1000


class RedisMirror:
    """Writes counter totals rather than increments, so task and batch retries are idempotent."""

    def __init__(self, client_factory: Callable[[], Any]):
        self._connect = client_factory

    @classmethod
    def from_url(cls, url: str) -> Self:
        """Create a mirror from a ``redis://host:port/database`` URL."""
        try:
            import redis
        except ImportError as error:
            raise ImportError("mirroring counters needs the 'redis' package") from error
        return cls(partial(redis.Redis.from_url, url))

    def write(self, counters: DataFrame) -> None:
        """Write counters as hash fields, or as strings if they have no field, using one connection per partition."""
        client_factory = self._connect

        def write_partition(rows) -> None:
            with client_factory() as client:
                for batch in batched(rows, PIPELINE_BATCH_SIZE):
                    pipeline = client.pipeline()
                    for key, field, value in batch:
                        if field:
                            pipeline.hset(key, field, value)
                        else:
                            pipeline.set(key, value)
                    pipeline.execute()

        counters.select(
            "counter_key", "counter_field", "counter_value"
        ).foreachPartition(write_partition)
