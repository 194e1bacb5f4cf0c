"""Test the quality classifier on held-out labels and its components against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    fold_of,
    create_df,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.tables import rows_of
from tillroll.llm.learning import sigmoid
from tillroll.llm.quality import (
    QualityClassifier,
    TwoLayerNetwork,
    WordVectors,
    document_quality,
    fit_temperature,
    filter_by_quality,
    score_quality,
)
from tillroll.llm.tokens import Tokens


def generate_spam(seed: int, num_words: int = 120) -> str:
    """Generate synthetic spam: uppercase text with exclamation marks between words."""
    return prose(seed, num_words).upper().replace(" ", "!!! ")


def test_context_vectors_sum_the_index_vectors_of_neighbours(spark):
    texts = ["ka to ka, mi", "to ka"]
    expected = np.zeros((64, 16))
    for text in texts:
        hashes = Tokens(pa.array([text]), lower=False, signs=True).hashes.tolist()
        token_dims = [
            [byte // 16 for byte in token_hash.to_bytes(8, "little")[:4]]
            for token_hash in hashes
        ]
        index_vectors = [[1, -1, 1, -1] @ np.eye(16)[dims] for dims in token_dims]
        for left in range(len(hashes) - 1):
            expected[(hashes[left] >> 32) % 64] += index_vectors[left + 1]
            expected[(hashes[left + 1] >> 32) % 64] += np.roll(index_vectors[left], 1)
    expected *= 127 / np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    assert (
        WordVectors.fit(
            create_df(spark, enumerate(texts)), dimensions=16, rows=64
        ).contexts
        == expected.round()
    ).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (1000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = TwoLayerNetwork(points[:500], labels[:500], hidden=16, seed=0)
    assert np.mean((network.logits(points[500:]) > 0) == labels[500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_held_out_predictions_have_high_per_class_recall_and_low_brier_score(
    spark, medium_tables
):
    true_labels = {
        doc_id: quality
        for doc_id, quality, _ in read_stored_rows(medium_tables, "labels")
    }
    rows = document_quality(spark, medium_tables).collect()
    assert all(
        row.held_out == (fold_of(row.doc_id, 3) == 1)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.02
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_tables, tmp_path
):
    labels = [
        (i, quality ^ (fold_of(i, 3) == 1))
        for i, quality, _ in read_stored_rows(small_tables, "labels")
    ]
    modified_dir = write_corpus(
        tmp_path,
        documents=[row[:2] for row in read_stored_rows(small_tables)][::-1],
        labels=labels,
    )
    assert rows_of(document_quality(spark, modified_dir)) == rows_of(
        document_quality(spark, small_tables)
    )


def test_scores_edge_case_rows_and_rejects_spam_with_clean_prefix(spark, odd_docs):
    prefixed_spam = (200, f"{prose(1, 2000)} {generate_spam(2, 20_000)}")
    spam_df = create_df(
        spark,
        [*((100 + seed, generate_spam(seed)) for seed in range(8)), prefixed_spam],
    )
    docs = odd_docs.unionByName(spam_df, allowMissingColumns=True)
    labels = [(n, int(n < 100)) for n in [*range(10), 17, 17, *range(100, 108)]] + [
        (None, 1),
        (14, None),
    ]
    classifier = QualityClassifier.fit(docs, create_df(spark, labels, "labels"))
    scored_rows = score_quality(odd_docs, classifier).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    filtered_df = filter_by_quality(docs, classifier)
    assert filtered_df.columns == odd_docs.columns
    assert {row.doc_id for row in filtered_df.collect()} & {0, 14, 18, 100, 200} == {
        0,
        14,
        18,
    }


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_accepts_all_documents_when_training_data_lacks_a_class(
    spark, odd_docs, no_docs, labels
):
    classifier = QualityClassifier.fit(
        odd_docs if labels else no_docs, create_df(spark, labels, "labels")
    )
    assert score_quality(no_docs, classifier).collect() == []
    assert rows_of(
        score_quality(odd_docs, classifier).select("score", "predicted").distinct()
    ) == [(0.5, 1)]
