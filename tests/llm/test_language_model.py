"""Test the attention model against unbatched scoring and finite differences, and unigram counts against a Counter."""

import tracemalloc
from collections import Counter
from itertools import pairwise
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from tests.conftest import sample_data_dir
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    fold_of,
    create_df,
    reference_tokenize,
    prose,
    read_stored_rows,
)
from tillroll.llm.attention import Pass, ModelShape, Weights, Windows
from tillroll.llm.corpus import in_fold, read_corpus
from tillroll.llm.language_model import (
    AttentionModel,
    language_model_scores,
    score_texts,
)
from tillroll.llm.learning import Adam
from tillroll.llm.piece_table import CONTEXTS, PieceTable, cluster_rows
from tillroll.llm.subwords import ID_TYPE, Subwords, TokenizedBlock, map_words
from tillroll.llm.unigrams import Unigrams
from tillroll.session import materialize

TINY_SHAPE = ModelShape(window=6, overlap=2, width=4, hidden=5, classes=3)


@pytest.fixture(scope="module")
def subwords():
    return Subwords.load()


@pytest.fixture(scope="module")
def encoded(spark, medium_tables, subwords):
    docs = read_corpus(spark, medium_tables).repartition(2, "doc_id")
    return materialize(
        docs.select(in_fold(5, 1).alias("held_out"), subwords.encode().alias("pieces"))
    )


@pytest.fixture(scope="module")
def model(encoded, subwords):
    return AttentionModel.fit(encoded.filter("not held_out"), subwords)


def next_token_probabilities(model: AttentionModel, context: list[int]) -> np.ndarray:
    """Compute reference next-token probabilities using standard attention at the last position of one window."""
    weights, table = model.weights, model.table
    inputs = (
        weights.embedding[table.rows[context]].astype(float)
        + weights.position[: len(context)]
    )
    attention = np.exp(
        inputs @ weights.key @ (inputs[-1] @ weights.query) / np.sqrt(model.shape.width)
    )
    residual = inputs[-1] + attention / attention.sum() @ (inputs @ weights.value)
    exp_logits = np.exp(
        np.tanh(residual @ weights.hidden + weights.hidden_bias) @ weights.output
        + weights.output_bias
    )
    return (exp_logits / exp_logits.sum())[table.classes] * np.exp(
        table.log_within(np.arange(table.end + 1), context[-1])
    )


def expected_unigram_metrics(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*reference_tokenize(text), None]
    )
    total = sum(counts.values())
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                    for token in tokens
                )
            ),
        )
        for tokens in ([*reference_tokenize(text), None] for text in texts)
    ]


def test_subword_encoding_round_trips(odd_docs, subwords):
    for text, pieces in odd_docs.select("text", subwords.encode()).collect():
        reconstructed = b"".join(
            subwords.pieces[token_id] for token_id in np.frombuffer(pieces, ID_TYPE)
        )
        assert reconstructed.decode() == "".join(
            f" {word}" for word in reference_tokenize(text)
        )


@pytest.mark.parametrize(
    "frequent", [[], ["the", "absent", "größe"], ["the", "größe", "of", "x" * 200]]
)
def test_frequent_words_are_not_reencoded_per_block(subwords, monkeypatch, frequent):
    block = TokenizedBlock(pa.array(["The größe of the", "", f"of {'x' * 200} the"]))
    expected = subwords.spelling.compute(block)
    cached_encoder = subwords.spelling_with(pa.array(frequent, pa.string()))
    encoded_words = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def record_and_encode(encoding, text):
        encoded_words.extend(text.split())
        return original_encode(encoding, text)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", record_and_encode)
    assert cached_encoder.compute(block) == expected
    assert encoded_words == [
        word for word in block.distinct.to_pylist() if word not in frequent
    ]


def test_windows_score_each_token_once_and_do_not_cross_sequences():
    sequences = [np.arange(length) + 100 * (length + 1) for length in range(14)]
    windows = Windows(sequences, 0, TINY_SHAPE)
    ids, targets, loss_mask = windows.take(slice(None))
    for i, sequence in enumerate(sequences):
        in_sequence = windows.owners == i
        assert targets[in_sequence][loss_mask[in_sequence]].tolist() == [*sequence, 0]
        assert set(ids[in_sequence].ravel()) <= {0, *sequence}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            rng.normal(0, 0.7, array.shape)
            for array in Weights.random(9, np.ones(3), TINY_SHAPE, 0)
        )
    )
    rows = rng.integers(1, 8, (3, 6))
    classes = rng.integers(3, size=(3, 4))
    loss_mask = rng.random((3, 4)) < 0.8

    def loss(delta: np.ndarray) -> float:
        return (
            -Pass(weights.moved(delta), rows, TINY_SHAPE)
            .log_probabilities(classes)[loss_mask]
            .mean()
        )

    used_rows, gradients = Pass(weights, rows, TINY_SHAPE).gradients(classes, loss_mask)
    embedding_gradient = np.zeros_like(weights.embedding)
    embedding_gradient[used_rows] = gradients.embedding
    numerical_gradients = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in np.eye(weights.flat().size) * 1e-6
    ]
    assert gradients._replace(embedding=embedding_gradient).flat() == pytest.approx(
        numerical_gradients, abs=1e-7
    )


def test_gradients_are_computed_mostly_in_place():
    rng = np.random.default_rng(0)
    shape = ModelShape()
    weights = Weights.random(100, np.ones(shape.classes), shape, 0)
    rows = rng.integers(100, size=(96, shape.window))
    classes = rng.integers(9, size=(96, shape.stride))
    tracemalloc.start()
    try:
        forward_pass = Pass(weights, rows, shape)
        forward_bytes, _ = tracemalloc.get_traced_memory()
        forward_pass.gradients(classes, classes >= 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.6 * forward_bytes


@pytest.mark.parametrize("spent_windows", [96, 5])
def test_pass_reuses_previous_buffers_without_leaking_stale_values(spent_windows):
    rng = np.random.default_rng(0)
    shape = ModelShape()
    weights = Weights.random(100, np.ones(shape.classes), shape, 0)
    weights = weights.moved(rng.normal(0, 0.1, weights.flat().size))
    rows = rng.integers(100, size=(96, shape.window))
    classes = rng.integers(9, size=(96, shape.stride))
    prev_pass = Pass(weights, 99 - rows[:spent_windows], shape)
    prev_pass.gradients(classes[:spent_windows], classes[:spent_windows] > 0)

    def profile_gradients(**kwargs) -> tuple[np.ndarray, int]:
        tracemalloc.start()
        try:
            _, gradients = Pass(weights, rows, shape, **kwargs).gradients(
                classes, classes < 8
            )
            return gradients.flat(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (expected, baseline_peak), (actual, reuse_peak) = (
        profile_gradients(),
        profile_gradients(spent=prev_pass),
    )
    assert np.array_equal(actual, expected)
    assert (reuse_peak < baseline_peak / 5) == (spent_windows == len(rows))


def test_sparse_adam_step_matches_dense_step_and_leaves_other_rows_unchanged():
    rng = np.random.default_rng(0)
    rows = np.array([4, 0, 2])
    sparse_params = np.ones((5, 3), np.float32)
    dense_params = np.ones((3, 3), np.float32)
    sparse_optimizer = Adam(sparse_params)
    dense_optimizer = Adam(dense_params)
    for gradient in rng.normal(size=(4, 3, 3)).astype(np.float32):
        sparse_optimizer.step_rows(rows, gradient, 0.1)
        dense_optimizer.step(gradient, 0.1)
    assert (
        np.array_equal(sparse_params[rows], dense_params)
        and (sparse_params[[1, 3]] == 1).all()
    )


def test_score_is_independent_of_previously_scored_texts(spark, model, subwords):
    duplicates_df = (
        create_df(spark, enumerate([prose(3, 2000)] * 120))
        .coalesce(1)
        .select(subwords.encode().alias("pieces"))
    )
    scores = [score for (score,) in duplicates_df.select(model.score()).collect()]
    assert scores == pytest.approx([scores[0]] * 120, rel=1e-6)


def test_batched_scores_equal_sum_of_normalized_causal_log_probabilities(
    spark, model, subwords
):
    docs = create_df(
        spark, enumerate([None, "the", prose(1, 11), prose(2, 60)])
    ).select(subwords.encode().alias("pieces"))
    shape, eos_id = model.shape, model.table.end
    for pieces, score in docs.select("pieces", model.score()).collect():
        targets = [*np.frombuffer(pieces, ID_TYPE), eos_id]
        expected = 0
        padded = [eos_id] * (shape.overlap + 1) + targets
        for pos, target in enumerate(targets):
            probs = next_token_probabilities(
                model, padded[pos - pos % shape.stride : pos + shape.overlap + 1]
            )
            assert probs.sum() == pytest.approx(1)
            expected += log10(probs[target])
        assert score == pytest.approx(expected, rel=1e-4)


def test_model_outperforms_subword_count_baseline_on_held_out_texts(encoded, model):
    held_out = (
        encoded.filter("held_out")
        .select("pieces", model.score().alias("score"))
        .collect()
    )
    ids = np.concatenate(
        [[*np.frombuffer(row.pieces, ID_TYPE), model.table.end] for row in held_out]
    )
    table = model.table
    baseline_log_probs = np.log(
        table.class_shares[table.classes[ids]]
    ) + table.log_within(ids, np.roll(ids, 1))
    assert sum(row.score for row in held_out) > 0.9 * baseline_log_probs.sum() / np.log(
        10
    )


def test_model_outperforms_unigram_baseline_when_few_held_out_words_are_unseen(spark):
    held_out = language_model_scores(spark, sample_data_dir("sf0.1")).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score


def test_subwords_with_similar_preceding_contexts_share_a_cluster():
    counts = np.array(
        [
            [900, 0, 90],
            [0, 800, 0],
            [450, 1, 50],
            [2, 300, 0],
            [0, 0, 700],
            [0, 3, 200],
        ],
        float,
    )
    labels = cluster_rows(counts, classes=3).tolist()
    assert [labels.index(label) for label in labels] == [0, 1, 0, 1, 4, 4]


def test_piece_table_counts_every_bigram(odd_docs, subwords):
    encoded = materialize(
        odd_docs.repartition(3).select(subwords.encode().alias("pieces"))
    )
    table = PieceTable.fit(encoded, subwords, classes=8)
    counts = np.zeros((table.rows.max() + 1, CONTEXTS), np.int64)
    for (pieces,) in encoded.collect():
        for prev_row, row in pairwise(
            table.rows[[table.end, *np.frombuffer(pieces, ID_TYPE), table.end]]
        ):
            counts[row, prev_row % CONTEXTS] += 1
    assert np.array_equal(
        table.log_shares,
        PieceTable.from_counts(table.rows, counts, classes=8).log_shares,
    )


def test_unigram_metrics_match_reference_on_sample_corpus(spark, small_tables):
    docs = read_stored_rows(small_tables)
    actual = sorted(language_model_scores(spark, small_tables).collect())
    expected = expected_unigram_metrics(
        [row[1] for row in docs if fold_of(row[0], 5) != 1], [row[1] for row in docs]
    )
    assert [row[:6] for row in actual] == [
        (row[0], fold_of(row[0], 5) == 1, *metrics)
        for row, metrics in zip(docs, expected)
    ]


@pytest.mark.parametrize("max_frequent", [0, 40])
def test_unigram_metrics_are_independent_of_broadcast_vocabulary_size(
    odd_docs, max_frequent
):
    unigrams = Unigrams.fit(odd_docs.filter("doc_id < 12"), max_frequent)
    counts_col = map_words("text", tally=unigrams.tally)["tally"]
    counts_df = odd_docs.select(
        "text", counts_col.alias("tally"), monotonically_increasing_id().alias("row")
    )
    actual = unigrams.with_scores(materialize(counts_df)).collect()
    train_texts = [
        row[1] for row in EDGE_CASE_DOCUMENTS if row[0] is not None and row[0] < 12
    ]
    assert len(unigrams.frequent) <= max_frequent
    assert [row[1:] for row in actual] == expected_unigram_metrics(
        train_texts, [row.text for row in actual]
    )


def test_word_counts_skip_redundant_partial_aggregation_before_shuffle(
    odd_docs, written_plans
):
    Unigrams.fit(odd_docs)
    post_shuffle, _, pre_shuffle = written_plans[0].partition("Exchange")
    assert (
        "HashAggregate" in post_shuffle
        and "MapInArrow" in pre_shuffle
        and "HashAggregate" not in pre_shuffle
    )


def test_scores_all_edge_case_rows_without_training_on_held_out_rows(
    odd_docs, subwords
):
    is_held_out = col("doc_id") >= 14
    actual = score_texts(odd_docs, is_held_out, subwords).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(isfinite(row.score) and row.score < 0 for row in actual)
    modified_df = odd_docs.withColumn(
        "text", when(is_held_out, "other words").otherwise(col("text"))
    )
    scores_before, scores_after = (
        sorted(row.score for row in rows if not row.held_out)
        for rows in (actual, score_texts(modified_df, is_held_out, subwords).collect())
    )
    assert scores_after == pytest.approx(scores_before, rel=1e-5)


def test_empty_training_set_yields_uniform_subword_distribution(
    spark, no_docs, subwords
):
    assert score_texts(no_docs, lit(False), subwords).collect() == []
    (row,) = score_texts(create_df(spark, [(1, "the")]), lit(True), subwords).collect()
    assert row == (
        1,
        True,
        2,
        0,
        0,
        0,
        pytest.approx(-2 * log10(len(subwords.pieces) + 1)),
    )
