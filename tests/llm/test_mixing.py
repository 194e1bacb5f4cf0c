"""Test source mixing: per-source targets, recursive shard splitting and the mixed output."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    reference_tokenize,
    prose,
    read_stored_rows,
)
from tests.tables import rows_of
from tillroll.llm.mixing import Mixer, shard_ranges, source_mix, source_targets


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at twice their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert source_targets(
        [10, 100, 1000, 0, 50], [5, 2, 1, 5, 0], Fraction(1000), 2
    ) == [20, 200, 780, 0, 0]
    assert source_targets([10, 20], [1, 1], Fraction(1000), 2) == [20, 40]


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_shard_ranges_are_balanced_disjoint_and_cover_each_quota(shards):
    quotas = np.array([1000, 0, 37, 1, 300])
    starts, counts = map(
        np.array,
        zip(*(shard_ranges(quotas, shards, shard, 0) for shard in range(shards))),
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (starts == counts.cumsum(axis=0) - counts).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_source_count_per_shard_has_hypergeometric_mean_and_variance():
    counts = [
        shard_ranges(np.array([300, 700]), 5, 3, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_sample_corpus_sources_meet_targets_within_tolerance(spark, medium_tables):
    docs = read_stored_rows(medium_tables)
    result_pdf = source_mix(spark, medium_tables).toPandas().sort_values("doc_id")
    assert list(result_pdf["size"]) == [len(reference_tokenize(row[1])) for row in docs]
    assert set(result_pdf.taken / result_pdf["size"]) == {0, 1, 2}
    sizes = result_pdf.groupby("source")["size"].sum().to_dict()
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * 9)), 1.5 * sum(sizes.values())
    )
    for source, source_pdf in result_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {sizes[source]}
        assert list(set(source_pdf.target)) == [pytest.approx(targets[source])]
        assert source_pdf.taken.sum() == pytest.approx(targets[source], rel=0.02)


@pytest.mark.parametrize("budget_ratio", [0.1, 0.4])
def test_skips_oversized_document_and_still_meets_target(spark, budget_ratio):
    docs = create_df(
        spark,
        [
            *((doc_id, "word " * (5 + doc_id % 11)) for doc_id in range(400)),
            (400, "word " * 5000),
        ],
    )
    for seed in range(2):
        plan = Mixer(budget_ratio=budget_ratio, block_words=20, seed=seed).plan(docs)
        sampled_rows = plan.draws.collect()
        assert len({row.key for row in sampled_rows}) == len(sampled_rows)
        smallest_unsampled = (
            plan.documents.join(plan.draws, "key", "left_anti").orderBy("size").first()
        )
        assert (
            abs(sum(row.size for row in sampled_rows) - smallest_unsampled.target)
            <= smallest_unsampled.size / 2
            < 8
        )


def test_shards_match_source_weights_regardless_of_input_partitioning(spark):
    weighted_rows = [
        (n, prose(n, 5 + n % 11), None, "web" if n % 4 else "books")
        for n in range(2000)
    ]
    docs = create_df(spark, [*weighted_rows, (0, "of no source")])
    mixer = Mixer(
        {"web": 1, "books": 1}, budget_ratio=0.8, block_words=20, shard_words=4000
    )
    mixed_pdf = mixer.mix(docs).toPandas()
    assert mixed_pdf.equals(mixed_pdf.sort_values(["shard", "shuffle_key"]))
    assert not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    word_counts = (
        mixed_pdf.text.str.split()
        .str.len()
        .groupby([mixed_pdf.shard, mixed_pdf.source], dropna=False)
        .sum()
        .unstack()
    )
    assert word_counts.to_numpy() == pytest.approx(np.full((4, 2), 2000), rel=0.2)
    assert mixer.mix(docs.repartition(5)).toPandas().equals(mixed_pdf)


def test_different_seeds_sample_different_documents(spark):
    docs = create_df(spark, [(doc_id, "word") for doc_id in range(100)])
    plans = [Mixer(budget_ratio=0.5, seed=seed).plan(docs) for seed in (0, 1)]
    first_ids, second_ids = (
        {row.key.doc_id for row in plan.draws.collect()} for plan in plans
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


def test_samples_each_non_blank_edge_case_row_as_a_separate_document(odd_docs, no_docs):
    mixed_df = Mixer(budget_ratio=9).mix(odd_docs)
    row_counts = Counter(rows_of(mixed_df.select("doc_id", "text", "lang", "source")))
    assert row_counts == {
        row: 2 for row in EDGE_CASE_DOCUMENTS if reference_tokenize(row[1])
    }
    assert sorted(mixed_df.columns) == sorted(odd_docs.columns)
    assert (
        dict(mixed_df.dtypes)["epoch"] == "bigint"
        and dict(mixed_df.dtypes)["size"] == "string"
    )
    assert Mixer().mix(no_docs).collect() == []


def test_sorts_null_source_last_and_enforces_max_sources(spark):
    docs = create_df(
        spark,
        [
            (doc_id, "a " * 100, None, source)
            for doc_id, source in enumerate([None, "é", "a", "Z"])
        ],
    )
    targets = dict(
        Mixer(budget_ratio=0.13)
        .plan(docs)
        .documents.select("source", "target")
        .collect()
    )
    assert targets == {"Z": 20, "a": 8, "é": 4, None: 20}
    with pytest.raises(ValueError, match="more than 3 sources"):
        Mixer(max_sources=3).plan(docs)
