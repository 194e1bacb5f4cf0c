"""Filtering a stream of documents against a word blocklist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from tillroll.functions.text import BLOCKED_WORDS, words
from tillroll.session import new_scratch_path
from tillroll.sinks.table import SumTable, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.job import StreamJob


class WordFilter(StreamJob):
    """Tokenizes each document, writes the words that are not blocklisted and counts those removed.

    Counts are stored in a table rather than an accumulator, so retries, replays and restarts do not affect them.
    """

    fixed_settings = ("blocked_words",)

    # Token arrays are several times larger than the source files, so read the text twice instead of caching.
    reuses_batch = False

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        blocked_words: Sequence[str] = BLOCKED_WORDS,
    ):
        super().__init__(spark, store)
        self.blocked_words = sorted(set(blocked_words))
        self.kept_words = Table(spark, f"{self.store}/kept_words")
        self.dropped = SumTable(spark, f"{self.store}/dropped", ["word"])

    def prepare(self, documents: DataFrame) -> DataFrame:
        return documents.select("doc_id", "text")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        allowed_words = F.filter(
            words(col("text")), lambda word: ~word.isin(self.blocked_words)
        )
        self.kept_words.append(
            batch.select("doc_id", allowed_words.alias("words")), batch_id
        )
        occurrences = batch.select("doc_id", explode(words(col("text"))).alias("word"))
        blocked_by_word = occurrences.filter(
            col("word").isin(self.blocked_words)
        ).groupBy("word")
        blocked_counts = blocked_by_word.agg(
            count("*").alias("dropped"), count_distinct("doc_id").alias("documents_hit")
        )
        self.dropped.append(blocked_counts, batch_id)

    def result(self) -> DataFrame:
        blocklist = self.spark.range(1).select(
            explode(lit(self.blocked_words)).alias("word")
        )
        return blocklist.join(self.dropped.read(), "word", "left").fillna(0)


def stream_blocklist_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all documents and return each blocked word's removal count and distinct document count."""
    job = WordFilter(spark, new_scratch_path(spark, "word-filter"))
    return job.catch_up(stream_table(spark, data_dir, "documents")).result()
