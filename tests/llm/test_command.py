"""Tests for the CLI entry points and their documentation."""

from importlib.resources import files

import corpus_pipeline
from tests.llm.texts import prose, write_corpus
from tillroll.llm.__main__ import QUERIES, main


def test_writes_query_result_to_output_path(spark, tmp_path):
    # Synthetic conversation turn.
    data_dir = write_corpus(tmp_path, conversations=[(1, 0, "user", "Hello")])
    main(
        ["formatted_conversations", "--data", data_dir, "--output", f"{tmp_path}/out"],
        spark,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").first().formatted
        == "### user: Hello</turn>\n"
    )


def test_pipeline_output_is_partitioned_by_shard_and_sorted_by_shuffle_key(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, prose(doc_id), "aa", "web") for doc_id in range(20)],
    )
    corpus_pipeline.main([data_dir, f"{tmp_path}/mix"], spark)
    keys = [
        row.shuffle_key
        for row in spark.read.parquet(f"{tmp_path}/mix/shard=0").collect()
    ]
    assert len(keys) == 30 and keys == sorted(keys)


def test_readme_lists_every_query():
    readme = (files("tillroll.llm") / "README.md").read_text("utf-8")
    assert all(f"`{query.__name__}`" in readme for query in QUERIES)
