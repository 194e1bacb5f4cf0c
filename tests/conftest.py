import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_shop import build_edge_case_tables
from tests.tables import physical_plan, write_tables
from tillroll.operators.lookup import BROADCAST_BYTES_SETTING
from tillroll.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once.

    The session time zone has a half-hour offset and daylight saving time; results must not depend on either.
    """
    session = build_session(
        "tillroll-tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Hadoop's default local file handling spawns several processes per file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_shop() -> dict[str, list[tuple]]:
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def odd_tables(odd_shop, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd-shop"), **odd_shop)


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_shortcuts(setting):
    """Disable broadcasts and partition coalescing to get the query plans used for large inputs."""
    setting(BROADCAST_BYTES_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def written_plans(setting, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    setting("spark.sql.maxMetadataStringLength", 2000)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
