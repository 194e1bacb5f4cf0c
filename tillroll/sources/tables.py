"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillroll.sinks.table import Table, is_table

SCHEMAS = {
    "order_messages": "partition_id bigint, msg_offset bigint, arrived_at timestamp, msg_key string, msg_value string",
    "order_archive": "order_time string, userid string, courseid string, fee string, flag string, orderid string",
    "access_lines": "line_id bigint, log_line string",
    "offset_commits": (
        "group_id string, partition_id bigint, from_offset bigint, until_offset bigint, committed_at timestamp"
    ),
    "counter_store": "counter_key string, counter_field string, counter_value bigint",
    "block_entries": "entry_kind string, entry_text string",
    "documents": "doc_id bigint, text string",
}

# Maximum micro-batch size in bytes when processing a backlog of files.
BATCH_BYTES_SETTING = "spark.tillroll.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 256 << 20


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file, a Parquet folder or a job's output ``Table`` with the declared columns of ``table``."""
    if is_table(spark, path):
        return (
            Table(spark, path)
            .read()
            .select([column.split()[0] for column in SCHEMAS[table].split(", ")])
        )
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_path(spark, table_path(data_dir, table), table)


def stream_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file, or a folder of incoming files, as a stream without copying the data."""
    if is_table(spark, path):
        raise ValueError(
            f"{path} is a stored table, whose files get merged; stream an export of it instead"
        )
    # The file source only accepts a single file if its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return (
        build_file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream."""
    return stream_path(spark, table_path(data_dir, table), table)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that processes each file once, in micro-batches of bounded size."""
    default_bytes = DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    # By default, Spark silently skips files that are more than a week older than the newest one.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
