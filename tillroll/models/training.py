"""Shared helpers for the model jobs: the time-based train/test split and per-run output folders."""

import json
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillroll.files import Folder
from tillroll.session import new_scratch_path

log = logging.getLogger(__name__)

# Orders before this date form the training set; orders on or after it form the test set.
DEFAULT_TEST_FROM = "20240212"


def parse_utc_midnight(day: str) -> int:
    """Return midnight UTC of a yyyyMMdd date in epoch seconds."""
    return int(datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC).timestamp())


def new_run_folder(spark: SparkSession, output_dir: str | None, model_name: str) -> str:
    """Return a unique path under ``output_dir`` or in scratch space, keeping old runs for comparison or rollback."""
    if output_dir is None:
        return new_scratch_path(spark, model_name)
    return f"{output_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def report_metrics(
    spark: SparkSession, run_dir: str, metrics: dict[str, float | None]
) -> None:
    """Log a run's evaluation metrics and save them next to the model as ``metrics.json``."""
    log.info("%s: %s", run_dir, metrics)
    Folder(spark, run_dir).create_text("metrics.json", json.dumps(metrics, indent=2))
