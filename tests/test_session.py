"""Tests for scratch file cleanup and cluster configuration requirements."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillroll.session import materialize, scratch_scope, get_shared_folder
from tillroll.sinks.database import (
    URL_SETTING,
    CatalogDatabase,
    JdbcDatabase,
    open_database,
)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))


def test_cluster_uses_jdbc_url_or_catalog_instead_of_embedded_database():
    url = "jdbc:postgresql://db.example/reports"
    assert open_database(
        fake_cluster_session({URL_SETTING: url}), "hdfs:///reports"
    ) == JdbcDatabase(url)
    assert open_database(
        fake_cluster_session({}), "hdfs:///reports"
    ) == CatalogDatabase("hdfs:///reports")


def test_scratch_scope_removes_only_its_own_files(spark):
    def write_scratch_file(df) -> Path:
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    existing_file = write_scratch_file(spark.range(1))
    with scratch_scope(spark):
        scoped_file = write_scratch_file(spark.range(1))
        assert scoped_file.exists()
    assert existing_file.exists()
    assert not scoped_file.exists()
