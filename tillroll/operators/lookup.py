"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillroll.files import Folder
from tillroll.session import materialize, new_scratch_path

BROADCAST_BYTES_SETTING = "spark.tillroll.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# Write snapshots uncompressed, because compressed file size can understate the data size by any factor.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

# Keep salt buckets well below the average partition size, so two in the same partition cause little skew.
SALTS_PER_TASK_SHARE = 8

# Maximum number of 64-bit rows in the prefilter bitmap, regardless of key count. Must be a power of two.
_PREFILTER_ROWS = 1 << 19


class LookupTable:
    """A materialized snapshot of a table with few rows per key, for joining to large inputs.

    The snapshot is written and measured up front. It is broadcast only if its uncompressed size is within
    ``spark.tillroll.broadcastBytes``. Otherwise a shuffle join is used, and any key with more rows than the average
    partition is salted across as many tasks as it needs. Only those hot keys are replicated.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        path = new_scratch_path(spark, "lookup")
        self.table = materialize(table, path, _UNCOMPRESSED_OPTIONS)
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = Folder(spark, path).size_in_bytes() <= broadcast_threshold

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to ``df``. The salt hashes the whole row, so rows sharing a key should differ.

        ``counts`` holds the join keys and their row ``count``, or a value proportional to it. If omitted, a
        shuffle join materializes ``df`` before counting its keys, so that it is computed only once.
        """
        keys = list(keys)
        if self.is_small:
            return df.join(broadcast(self.table), keys, how)
        if counts is None:
            df = materialize(df)
            counts = df.groupBy(*keys).count()
        hot_keys = broadcast(_find_hot_keys(counts, keys))
        num_salts = coalesce("_salts", lit(1))

        def with_salt_count(side: DataFrame) -> DataFrame:
            return side.join(hot_keys, xxhash64(*keys) == col("_hot"), "left").drop(
                "_hot"
            )

        salted_df = (
            with_salt_count(df)
            .withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
            .drop("_salts")
        )
        salted_table = (
            with_salt_count(self.table)
            .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            .drop("_salts")
        )
        return salted_df.join(salted_table, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``df`` through a single-use ``LookupTable``."""
    return LookupTable(table).join(df, keys, how, counts)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys are in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use this single-hash Bloom filter before a selective join. Each key sets one bit in a broadcast bitmap, giving
    a false positive rate of about 3% per million keys. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(_PREFILTER_ROWS - 1)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_line")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_line")) & (bit_get("_bits", bit_index) == 1),
        "left_semi",
    )


def _find_hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash and ``_salts`` of keys above the average partition size (always fewer keys than partitions)."""
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_counts = materialize(counts.select(xxhash64(*keys).alias("_hot"), "count"))
    rows_per_partition = max(
        1, (hashed_counts.agg(F.sum("count")).first()[0] or 0) / num_partitions
    )
    hot_keys = hashed_counts.filter(col("count") > rows_per_partition).groupBy("_hot")
    return materialize(
        hot_keys.agg(
            ceil(F.max("count") / rows_per_partition * SALTS_PER_TASK_SHARE)
            .cast("int")
            .alias("_salts")
        )
    )
