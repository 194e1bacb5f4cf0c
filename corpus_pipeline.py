"""From raw documents to a training mix: filter by language and quality, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), fits any model it needs on its input documents, and applies it to all of
them. Every stage except the last returns a subset of its input rows unchanged, including extra columns. Empty input
produces empty output. See the operator docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import read_corpus
from tillroll.llm.decontamination import ContainmentSearch
from tillroll.llm.language import LanguageProfiles, filter_by_language
from tillroll.llm.mixing import Mixer
from tillroll.llm.quality import QualityClassifier, filter_by_quality
from tillroll.llm.simhash import SimHash
from tillroll.session import build_session, materialize, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang`` (if any)."""
    return filter_by_language(docs, LanguageProfiles.fit(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rated low quality by a classifier trained on ``labels``. Keep all if there are no labels."""
    return filter_by_quality(
        docs, QualityClassifier.fit(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near-duplicates and repeated rows, keeping one row per group (lowest ID)."""
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return ContainmentSearch(threshold=0.8, shingle_words=5).remove(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents containing words by source weight (5, 2, 1, ...), at most twice each, and assign shards."""
    return Mixer(budget_ratio=1.5, max_epochs=2).mix(docs)


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the training mix partitioned by shard, then clean up the intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.data).orderBy("shard", "shuffle_key").write.partitionBy(
            "shard"
        ).parquet(args.output)


if __name__ == "__main__":
    main()
