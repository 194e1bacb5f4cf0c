"""Test Kafka options and consumers without a broker, using a fake source with Kafka's schema and offsets."""

import json
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tests.tables import as_json, timestamp_at, record, rows_of
from tillroll.sources import topic as topic_module
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.topic import KafkaTopic, from_kafka_records, open_topic
from tillroll.streaming.resume import ResumingConsumer

KAFKA_COLUMNS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


class FileBroker(DataSource):
    """Fake Kafka source that reads the ``orders`` topic from the JSON file given in ``kafka.bootstrap.servers``."""

    def schema(self):
        return KAFKA_COLUMNS

    def streamReader(self, schema):
        return FileBrokerReader(
            Path(self.options["kafka.bootstrap.servers"]),
            self.options["startingOffsets"],
        )


class FileBrokerReader(DataSourceStreamReader):
    def __init__(self, path: Path, start: str):
        self.values = json.loads(path.read_text())
        self.start = start

    def initialOffset(self):
        start = (
            self.latestOffset() if self.start == "latest" else json.loads(self.start)
        )
        if start["orders"].keys() != self.values.keys():
            raise ValueError("starting offsets must name every partition")
        # As in Spark's Kafka source, -2 means the earliest offset.
        return {
            "orders": {
                partition: 0 if offset == -2 else offset
                for partition, offset in start["orders"].items()
            }
        }

    def latestOffset(self):
        return {
            "orders": {
                partition: len(values) for partition, values in self.values.items()
            }
        }

    def partitions(self, start, end):
        return [
            InputPartition((p, range(start["orders"][p], end["orders"][p])))
            for p in self.values
        ]

    def read(self, partition):
        partition_id, offsets = partition.value
        for offset in offsets:
            yield None, self.values[partition_id][offset].encode(), "orders", int(
                partition_id
            ), offset, datetime(2024, 3, 10)


def test_parses_kafka_url_into_source_and_sink_options():
    topic = open_topic(
        "kafka://one.example:9092,two.example:9092/orders", group="counters"
    )
    servers = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    source_options = {
        "subscribe": "orders",
        "startingOffsets": "latest",
        "kafka.group.id": "counters",
    }
    assert topic.stream_options() == servers | source_options
    assert (
        topic.stream_options({0: 5, 1: 7})["startingOffsets"]
        == '{"orders": {"0": 5, "1": 7}}'
    )
    assert topic.publish_options() == servers | {"topic": "orders", "kafka.acks": "all"}
    assert (
        KafkaTopic("host:1", "orders", max_batch_messages=9).stream_options()[
            "maxOffsetsPerTrigger"
        ]
        == "9"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://host:9092")


def test_converts_kafka_records_to_order_messages(spark):
    arrived_at = datetime(2024, 1, 1)
    records = spark.createDataFrame(
        [(None, "é".encode(), "orders", 3, 7, arrived_at)], KAFKA_COLUMNS
    )
    expected = spark.createDataFrame(
        [(3, 7, arrived_at, None, "é")], SCHEMAS["order_messages"]
    )
    assert from_kafka_records(records).schema == expected.schema
    assert from_kafka_records(records).collect() == expected.collect()


def test_consumer_resumes_with_uncommitted_empty_and_new_partitions(
    spark, tmp_path, monkeypatch
):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FileBroker)
    monkeypatch.setattr(topic_module, "KAFKA_FORMAT", FileBroker.name())
    commits = spark.createDataFrame(
        [("order_counters", 0, 0, 1, timestamp_at(0))], SCHEMAS["offset_commits"]
    )

    def run_consumer(*partition_sizes: int) -> list[tuple]:
        values = {
            partition: [as_json(record())] * size
            for partition, size in enumerate(partition_sizes)
        }
        (tmp_path / "topic.json").write_text(json.dumps(values))
        topic = KafkaTopic(str(tmp_path / "topic.json"), "orders")
        result = (
            ResumingConsumer(spark, tmp_path / "store")
            .catch_up(topic, commits)
            .result()
        )
        return rows_of(result.select("partition_id", "start_offset", "consumed"))

    assert run_consumer(3, 2, 0) == [(0, 1, 2), (1, 2, 0), (2, 0, 0)]
    assert run_consumer(3, 3, 1, 2) == [(0, 1, 2), (1, 2, 1), (2, 0, 1), (3, 0, 2)]
