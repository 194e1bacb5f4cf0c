"""Batch and streaming readers for text logs. Compression is inferred from the file extension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators.ordered import with_ranks
from tillroll.sources.tables import build_file_stream_reader


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning each ``line`` with its ``file`` and split start offset (``piece``)."""
    return _with_file_metadata(
        spark.read.option("recursiveFileLookup", "true").text(folder)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as ``read_lines``."""
    return _with_file_metadata(
        build_file_stream_reader(spark)
        .option("recursiveFileLookup", "true")
        .text(folder)
    )


def to_access_lines(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Convert lines read directly from files to ``line_id``, ``log_line`` and ``file`` columns.

    Ids are ordered by file name and then by position in the file, so the same files get the same ids on a retry,
    regardless of how they are split across tasks.
    """
    ranked = with_ranks(lines, ["file", "piece"], "rank", in_runs=True)
    return ranked.select(
        (col("rank") + first_id).alias("line_id"), col("line").alias("log_line"), "file"
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select("_metadata.file_path", "_metadata.file_block_start", "value").toDF(
        "file", "piece", "line"
    )
