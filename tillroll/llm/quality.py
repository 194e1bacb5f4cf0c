"""A quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Every word, and every run of a punctuation mark, has a sparse random index vector. Its context vector is the sum of
the index vectors of its neighbours throughout the corpus, and its word vector concatenates the two. A document's word
vectors are pooled and passed through a two-layer network to produce a logit. Temperature scaling, fitted on
out-of-fold predictions, converts the logit to a calibrated probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillroll.llm.corpus import (
    in_fold,
    sample_labelled_documents,
    plain_text,
    read_corpus,
)
from tillroll.llm.learning import Adam, sigmoid
from tillroll.llm.tasks import (
    Batches,
    iter_block_slices,
    map_texts,
    sum_partition_arrays,
)
from tillroll.llm.tokens import Tokens

THRESHOLD = 0.5

# The non-zero entries of an index vector. Each entry's position comes from one byte of the word's hash.
_SIGNS = np.array([1, -1, 1, -1])

# Means are smoothed with this many extra zero vectors, because estimates from short texts are noisy.
_PRIOR_WORDS = 16

_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class WordVectors:
    """Context vectors scaled to norm 127 and quantised to int8. Words are hashed to rows, so the size is fixed."""

    contexts: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 64, rows: int = 1 << 14
    ) -> "WordVectors":
        """Sum the neighbours' index vectors for every word in ``text``, rotating left neighbours by one position."""
        if not 1 < dimensions <= 256:
            raise ValueError("dimensions must lie between 2 and 256")

        def sum_neighbours(batches: Batches) -> np.ndarray:
            sums = np.zeros(rows * dimensions, np.int64)
            for texts in (
                batch["text"][block]
                for batch in batches
                for block in iter_block_slices(batch["text"])
            ):
                tokens = Tokens(texts, lower=False, signs=True)
                row_starts = _rows(tokens, rows) * dimensions
                positions = _index_positions(tokens, dimensions)
                left = np.flatnonzero(tokens.owners[:-1] == tokens.owners[1:])
                for position, sign in zip(positions, _SIGNS):
                    np.add.at(sums, row_starts[left] + position[left + 1], sign)
                    np.add.at(
                        sums,
                        row_starts[left + 1] + (position[left] + 1) % dimensions,
                        sign,
                    )
            return sums

        sums = sum_partition_arrays(
            docs.select(plain_text().alias("text")), sum_neighbours, (rows, dimensions)
        ).astype(float)
        return cls(
            np.rint(
                127 * sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
            ).astype(np.int8)
        )

    @property
    def pooled_size(self) -> int:
        return 2 * self.contexts.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its mean word vector and two repetition features.

        These are the norm of the mean index vector, which is large when there are few distinct words, and the mean dot
        product of adjacent index vectors, which only increases when a word is repeated consecutively.
        """
        rows, dimensions = self.contexts.shape
        tokens = Tokens(texts, lower=False, signs=True)
        index_vectors = np.zeros((len(tokens.owners), dimensions), np.int8)
        for position, sign in zip(
            _index_positions(tokens, dimensions), _SIGNS.astype(np.int8)
        ):
            index_vectors[np.arange(len(position)), position] += sign
        contexts = self.contexts.take(_rows(tokens, rows), axis=0)
        pooled = np.empty((len(texts), self.pooled_size))
        for i, (start, end) in enumerate(zip(tokens.bounds[:-1], tokens.bounds[1:])):
            text_vectors = index_vectors[start:end]
            index_sum = text_vectors.sum(axis=0, dtype=np.int32) / np.sqrt(len(_SIGNS))
            adjacent_similarity = (text_vectors[:-1] * text_vectors[1:]).sum(
                dtype=np.int64
            ) / len(_SIGNS)
            context_sum = contexts[start:end].sum(axis=0, dtype=np.int64) / 127
            pooled[i] = np.concatenate(
                [
                    index_sum,
                    context_sum,
                    [np.linalg.norm(index_sum), adjacent_similarity],
                ]
            )
        return pooled / (tokens.counts[:, None] + _PRIOR_WORDS)


class TwoLayerNetwork:
    """A network with one ReLU hidden layer and one output, trained on cross-entropy with weight decay."""

    STEPS, BATCH, RATE, DECAY = 1200, 256, 0.02, 1e-4

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        self.centre = features.sum(axis=0) / max(len(features), 1)
        self.first = rng.normal(0, 0.3, (features.shape[1], hidden))
        self.first_bias = np.zeros(hidden)
        self.second = np.zeros(hidden)
        self.second_bias = np.zeros(1)
        optimisers = [
            Adam(params)
            for params in (self.first, self.first_bias, self.second, self.second_bias)
        ]
        for step in range(self.STEPS if 0 < labels.sum() < len(labels) else 0):
            batch = rng.integers(len(labels), size=self.BATCH)
            for optimiser, gradient in zip(
                optimisers, self._gradients(features[batch], labels[batch])
            ):
                optimiser.step(gradient, self.RATE * (1 - step / self.STEPS))

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives a row bit-identical results regardless of the other rows in the batch.
        hidden = np.maximum(
            np.einsum("tf,fh->th", features - self.centre, self.first)
            + self.first_bias,
            0,
        )
        return np.einsum("th,h->t", hidden, self.second) + self.second_bias

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = features - self.centre
        hidden = np.maximum(inputs @ self.first + self.first_bias, 0)
        errors = (sigmoid(hidden @ self.second + self.second_bias) - labels) / len(
            labels
        )
        hidden_errors = np.outer(errors, self.second) * (hidden > 0)
        return (
            inputs.T @ hidden_errors + self.DECAY * self.first,
            hidden_errors.sum(axis=0),
            errors @ hidden + self.DECAY * self.second,
            errors.sum(keepdims=True),
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits (Guo et al., 2017).

    Uses Platt's label smoothing, since perfectly classified examples would otherwise drive the temperature to zero.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    losses = [
        (np.logaddexp(0, logits / temp) - targets * logits / temp).sum()
        for temp in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class QualityClassifier:
    vectors: WordVectors
    network: TwoLayerNetwork
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        hidden: int = 32,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit word vectors on all ``docs``, and train the network on at most ``max_examples`` labelled ones.

        ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; rows with a null in either are ignored.
        Unless both classes are present, every score is 0.5, so nothing is rejected.
        """
        vectors = WordVectors.fit(docs)
        pooled = map_texts(
            lambda texts: pa.array(list(vectors.pool(texts))), "text", "array<double>"
        )
        examples = sample_labelled_documents(docs, labels, "quality", max_examples)
        sample = examples.select(
            xxhash64("text").alias("order"), pooled.alias("pooled"), "label"
        ).toArrow()
        sample = sample.sort_by("order")
        features = (
            sample["pooled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vectors.pooled_size)
        )
        targets = sample["label"].to_numpy()

        oof_logits = np.zeros(len(targets))
        for fold in range(_CALIBRATION_FOLDS):
            held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == fold
            network = TwoLayerNetwork(
                features[~held_out], targets[~held_out], hidden, seed
            )
            oof_logits[held_out] = network.logits(features[held_out])
        return cls(
            vectors,
            TwoLayerNetwork(features, targets, hidden, seed),
            fit_temperature(oof_logits, targets),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good. Texts are never truncated, and null is scored as empty."""
        return map_texts(self._score_block, text, "double")

    def _score_block(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.network.logits(self.vectors.pool(texts)) / self.temperature)
        )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 at or above the threshold), replacing existing columns with these names.

    Scores depend only on the text, so duplicate rows get identical results and null ids are preserved. Empty input
    gives empty output.
    """
    scored = docs.withColumn("score", classifier.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at or above the threshold, unchanged."""
    return docs.filter(classifier.score() >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the labels of two thirds of them; the rest are ``held_out``."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(3, 1)
    classifier = QualityClassifier.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _rows(tokens: Tokens, rows: int) -> np.ndarray:
    return (tokens.hashes >> np.uint64(32)).astype(np.int64) % rows


def _index_positions(tokens: Tokens, dimensions: int) -> list[np.ndarray]:
    """Return the position of each ``_SIGNS`` entry in each token's index vector."""
    hashes = tokens.hashes.view(np.int64)
    return [
        (hashes >> 8 * byte & 0xFF) * dimensions >> 8 for byte in range(len(_SIGNS))
    ]
