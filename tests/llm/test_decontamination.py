"""Test containment search against a brute-force comparison of every benchmark item with every document."""

import random
from fractions import Fraction

import pytest
import regex

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    read_stored_rows,
)
from tests.tables import physical_plan, rows_of
from tillroll.llm.decontamination import ContainmentSearch, benchmark_contamination

EDGE_CASE_ITEMS = [
    (1, " ".join(LONG_TEXT.split()[-14:])),
    *[(2, " ".join(prose(17).split()[5:30]))] * 2,
    (None, " ".join(prose(20).split()[:20])),
    (3, None),
    (4, "?!"),
    (5, "àb C"),
]


def brute_force_matches(
    docs: list[tuple], items: list[tuple], threshold: str = "0.8"
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())

    def shingles(tokens: list[str], width: int) -> set[tuple]:
        return {
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        }

    queries = [
        (item_id, min(5, len(tokenize(text))), tokenize(text))
        for item_id, text in set(items)
        if tokenize(text)
    ]
    matches = []
    for doc_id, text, *_ in docs:
        doc_shingles = {
            width: shingles(tokenize(text), width)
            for width in {width for _, width, _ in queries}
        }
        for item_id, width, tokens in queries:
            containment = Fraction(
                len(shingles(tokens, width) & doc_shingles[width]),
                len(shingles(tokens, width)),
            )
            matches += [(doc_id, item_id, float(containment))] * (
                containment >= Fraction(threshold)
            )
    return sorted(matches, key=repr)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_sample_corpus_matches_brute_force_without_shuffle(spark, medium_tables):
    result = benchmark_contamination(spark, medium_tables)
    expected = brute_force_matches(
        read_stored_rows(medium_tables), read_stored_rows(medium_tables, "benchmark")
    )
    assert collect_sorted(result) == expected != []
    assert "Exchange" not in physical_plan(result)


@pytest.mark.parametrize(
    "threshold, block_bytes",
    [("0.8", 1 << 20), ("0.8", 4000), ("0.5", 1 << 20), ("1", 1 << 20)],
)
def test_perturbed_items_of_any_length_match_brute_force_near_threshold(
    spark, threshold, block_bytes
):
    rng = random.Random(0)
    items = [
        (size, prose(size, size))
        for size in (3, 5, 9, 14, 19, 20, 24, 36, 37, 64, 69, 140, 300)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(1 + len(words) // 12)):
            words[rng.randrange(len(words))] = "changed"
        truncated = words[: len(words) - rng.randrange(1 + len(words) // 4)]
        docs.append(
            (
                doc_id,
                " ".join([prose(500 + doc_id, rng.choice([0, 40, 900])), *truncated]),
            )
        )
    search = ContainmentSearch(float(threshold), block_bytes=block_bytes)
    matches = search.find(create_df(spark, docs), create_df(spark, items, "benchmark"))
    assert collect_sorted(matches) == brute_force_matches(docs, items, threshold)


def test_matches_ignore_case_whitespace_and_punctuation_but_do_not_span_documents(
    spark,
):
    item = "What is the capital of France and which river runs through it"
    words = item.split()
    docs = [
        (1, f"Quiz: {',\n  '.join(words).upper()}?"),
        (2, " ".join(words[:6])),
        (3, " ".join(words[6:])),
    ]
    matches = ContainmentSearch().find(
        create_df(spark, docs).coalesce(1), create_df(spark, [(7, item)], "benchmark")
    )
    assert rows_of(matches) == [(1, 7, 1.0)]


def test_finds_and_removes_contamination_in_edge_case_data(spark, odd_docs):
    benchmark = create_df(spark, EDGE_CASE_ITEMS, "benchmark")
    expected = brute_force_matches(EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS)
    assert collect_sorted(ContainmentSearch().find(odd_docs, benchmark)) == expected
    clean_df = ContainmentSearch(block_bytes=400).remove(odd_docs, benchmark)
    assert clean_df.exceptAll(odd_docs).isEmpty()
    assert sorted(
        (row.doc_id for row in odd_docs.exceptAll(clean_df).collect()), key=repr
    ) == [row[0] for row in expected]


def test_each_task_holds_at_most_one_benchmark_block(
    spark, odd_docs, no_shortcuts, written_plans
):
    benchmark = create_df(spark, EDGE_CASE_ITEMS, "benchmark")
    clean_df = ContainmentSearch(block_bytes=200).remove(odd_docs, benchmark)
    assert rows_of(clean_df) == rows_of(ContainmentSearch().remove(odd_docs, benchmark))
    plan_lines = "\n".join([*written_plans, physical_plan(clean_df)]).splitlines()
    udf_counts = [
        line.count("apply(") for line in plan_lines if "ArrowEvalPython" in line
    ]
    assert len(udf_counts) > 1 and set(udf_counts) == {1}


def test_empty_tables_match_nothing(spark, odd_docs, no_docs):
    assert (
        ContainmentSearch()
        .find(no_docs, create_df(spark, EDGE_CASE_ITEMS, "benchmark"))
        .collect()
        == []
    )
    assert ContainmentSearch().remove(
        odd_docs, create_df(spark, [], "benchmark")
    ).count() == len(EDGE_CASE_DOCUMENTS)
