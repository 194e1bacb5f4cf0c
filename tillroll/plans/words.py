"""Word counts with a blocklist."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tillroll.functions.text import BLOCKED_WORDS, words
from tillroll.session import materialize
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)


def blocklist_word_counts(
    spark: SparkSession, data_dir: str, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Count words in the documents, excluding blocked words, and log how many occurrences were removed.

    Blocked words are counted with the rest and filtered out after aggregation. An accumulator would
    double-count them on task retries.
    """
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() < parallelism:
        # Repartition to use idle cores: counting words costs far more than shuffling the text.
        documents = documents.repartition(parallelism, "doc_id")
    occurrences = documents.select(explode(words(col("text"))).alias("word"))
    counts = materialize(
        occurrences.groupBy("word").agg(count("*").alias("occurrences"))
    )
    is_blocked = col("word").isin(*blocked_words)
    removed_count = counts.filter(is_blocked).agg(F.sum("occurrences")).first()[0]
    log.info("the blocklist removed %d occurrences", removed_count or 0)
    return counts.filter(~is_blocked)
