"""Run one corpus operator over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm.chat import formatted_conversations
from tillroll.llm.decontamination import benchmark_contamination
from tillroll.llm.edit_join import edit_distance_groups
from tillroll.llm.language import document_languages
from tillroll.llm.language_model import language_model_scores
from tillroll.llm.licences import licence_scan
from tillroll.llm.mixing import source_mix
from tillroll.llm.quality import document_quality
from tillroll.llm.simhash import simhash_groups
from tillroll.llm.toxicity import document_toxicity
from tillroll.session import build_session, scratch_scope

QUERIES = (
    document_languages,
    document_quality,
    document_toxicity,
    language_model_scores,
    licence_scan,
    simhash_groups,
    edit_distance_groups,
    benchmark_contamination,
    source_mix,
    formatted_conversations,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and clean up its temporary files on exit."""
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query).replace("``", "").replace("%", "%%"),
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
