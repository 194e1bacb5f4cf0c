"""Spark session setup and scratch storage shared by all executors."""

import io
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A sum that overflows 64 bits must fail instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Each micro-batch rebuilds the same plans. These settings reduce that overhead and allow codegen cache reuse.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "tillroll", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure the master and resources via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's JVM and disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local mode may fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{_scratch_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope scratch paths to a new folder that is deleted on exit, so long-running jobs do not accumulate files."""
    parent, name = new_scratch_path(spark, "scope").rsplit("/", 1)
    token = _scratch_scope.set(f"{parent}/{name}")
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        Folder(spark, parent).remove(name)


def materialize(
    df: DataFrame, path: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet, by default in the shared folder, and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "stage")
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on all executors, including those added later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was supplied via ``--py-files``, so executors already receive it.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, _get_application_folder(spark))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create(archive_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_app_ids.add(sc.applicationId)


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tillroll-{spark.sparkContext.applicationId}"
