"""Test the output of each corpus pipeline stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import prose, read_stored_rows, write_corpus
from tests.tables import rows_of
from tillroll.llm.corpus import read_corpus
from tillroll.session import materialize

BENCHMARK_ITEM = prose(900, 25)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a synthetic corpus of clean documents (IDs 0-39) plus documents for each filter stage to remove."""
    clean = [
        (n, prose(n, 400, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    unreadable = [(100, None, "aa", "s0"), (101, "12 34 !!", "aa", "s0")]
    spam = [
        (200 + seed, prose(seed).replace(" ", "$$$ "), "aa", "s1") for seed in range(8)
    ]
    duplicates = [
        (300, clean[0][1], "aa", "s2"),
        (301, clean[2][1].replace(" ", "  ", 5).capitalize(), "aa", "s2"),
    ]
    contaminated = [(400, f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}", "aa", "s3")]
    labels = [(doc_id, 1) for doc_id in range(20)] + [
        (doc_id, 0) for doc_id in range(200, 205)
    ]
    documents = clean + unreadable + spam + duplicates + contaminated
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=documents,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def run_stages(spark, docs, data_dir: str) -> list:
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, data_dir)))
    return outputs


def test_each_stage_removes_exactly_its_target_documents(spark, planted):
    docs = read_corpus(spark, planted)
    *filtered_dfs, mixed_df = run_stages(spark, docs, planted)
    for stage_number, stage_df in enumerate(filtered_dfs, 1):
        assert rows_of(stage_df) == [
            row
            for row in read_stored_rows(planted)
            if not 1 <= row[0] // 100 <= stage_number
        ]
    assert Counter(row.source for row in mixed_df.collect()) == {
        "s0": 20,
        "s1": 13,
        "s2": 7,
        "s3": 20,
    }


def test_stages_filter_edge_case_rows_without_modifying_them(spark, odd_docs, planted):
    *filtered_dfs, mixed_df = run_stages(spark, odd_docs, planted)
    for input_df, output_df in zip([odd_docs, *filtered_dfs], filtered_dfs):
        assert output_df.schema == input_df.schema
        assert Counter(rows_of(output_df)) <= Counter(rows_of(input_df))
    retained_counts = Counter(row.doc_id for row in filtered_dfs[-1].collect())
    assert [
        retained_counts[doc_id] for doc_id in (0, 10, 11, 14, 16, 17, 18, None)
    ] == [1, 0, 0, 1, 0, 1, 2, 1]
    assert {row.doc_id for row in mixed_df.collect()} <= retained_counts.keys()


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "epoch",
        "shard",
        "shuffle_key",
    ]
    assert mixed_df.collect() == []
