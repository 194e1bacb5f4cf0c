"""Text scoring with a causal self-attention model trained on the corpus itself.

The corpus is tokenized into subword ids once and materialized. The output is factored by class (Goodman, 2001): the
network predicts a token's class, and the counts in ``piece_table`` give its probability within the class. Training
runs for one epoch, split into a few phases. In each phase, all tasks start from the same weights and take Adam steps
on their own partition, and the resulting weights are averaged (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tillroll.llm.attention import Pass, ModelShape, Weights, Windows
from tillroll.llm.corpus import in_fold, read_corpus, with_struct_fields
from tillroll.llm.learning import Adam
from tillroll.llm.piece_table import PieceTable
from tillroll.llm.subwords import ID_TYPE, Subwords, map_words
from tillroll.llm.tasks import (
    Batches,
    make_arrow_udf,
    iter_block_slices,
    sum_partition_arrays,
)
from tillroll.llm.unigrams import Unigrams
from tillroll.session import materialize

# Training shards and learning rate for each phase. Short phases come first, because parameter averaging helps
# only once the hidden units are aligned across tasks.
TRAINING_PHASES = ((range(0, 1), 0.03), (range(1, 4), 0.02), (range(4, 16), 0.008))
TRAINING_SHARDS = 16

_WINDOWS_PER_BATCH = 96
_SHUFFLE_BUFFER_BYTES = 8 << 20

# A forward pass evicts the piece table from the CPU cache, so lookups are done for this many batches at once.
_BATCHES_PER_LOOKUP = 32

# Smaller batches are dominated by NumPy call overhead, and larger ones exceed the CPU cache. Does not affect scores.
_SCORING_BATCH_SIZE = 192

# Weight deltas are quantized to integer multiples of this before they are summed.
_WEIGHT_UNIT = 2.0**-16


@dataclass(frozen=True)
class AttentionModel:
    shape: ModelShape
    table: PieceTable
    weights: Weights

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        subwords: Subwords,
        shape: ModelShape = ModelShape(),
        seed: int = 0,
    ) -> "AttentionModel":
        """Train on all rows of a materialized DataFrame whose ``pieces`` column comes from ``subwords.encode``.

        Task retries are deterministic. A different partitioning gives slightly different weights.
        """
        pieces = encoded.select("pieces")
        table = PieceTable.fit(pieces, subwords, shape.classes)
        model = cls(
            shape,
            table,
            Weights.random(table.rows.max() + 1, table.class_shares, shape, seed),
        )
        shard_id = pmod(xxhash64("pieces", lit(seed)), lit(TRAINING_SHARDS))
        for shards, learning_rate in TRAINING_PHASES:
            model = model._trained(
                pieces.filter(shard_id.between(shards[0], shards[-1])),
                learning_rate,
                seed,
            )
        return model

    def score(self, pieces: Column | str = "pieces") -> Column:
        """Return the log10 probability of an encoded text, including its end-of-sequence token."""
        return make_arrow_udf(self._score_batch, "double")(pieces)

    def _score_batch(self, encoded: pa.Array) -> pa.Array:
        scores, forward_pass = [], None
        for sequences in _iter_sequence_blocks(encoded):
            windows = Windows(sequences, self.table.end, self.shape)
            window_scores = np.empty(len(windows))
            for chunk in _slices(
                len(windows), _BATCHES_PER_LOOKUP * _SCORING_BATCH_SIZE
            ):
                input_ids, target_ids, loss_mask = windows.take(chunk)
                embedding_rows = self.table.rows.take(input_ids)
                classes = self.table.classes.take(target_ids)
                log_probs = self.table.log_within(
                    target_ids, input_ids[:, self.shape.overlap :]
                )
                for batch in _slices(len(input_ids), _SCORING_BATCH_SIZE):
                    forward_pass = Pass(
                        self.weights,
                        embedding_rows[batch],
                        self.shape,
                        spent=forward_pass,
                    )
                    log_probs[batch] += forward_pass.log_probabilities(classes[batch])
                window_scores[chunk] = (log_probs * loss_mask).sum(axis=1, dtype=float)
            scores.append(np.bincount(windows.owners, window_scores))
        return pa.array(np.concatenate(scores) / log(10))

    def _trained(
        self, pieces: DataFrame, learning_rate: float, seed: int
    ) -> "AttentionModel":
        """Train a copy of the model on each partition and return their average, weighted by window count."""

        def train_partition(batches: Batches) -> np.ndarray:
            flat_weights = self.weights.flat()
            rng = np.random.default_rng(seed)
            num_windows = 0
            weights = self.weights.over(flat_weights)
            forward_pass = None
            embedding_optimiser = Adam(weights.embedding)
            layer_optimiser = Adam(flat_weights[weights.embedding.size :])
            for sequences in (
                block
                for batch in batches
                for block in _iter_sequence_blocks(batch["pieces"])
            ):
                windows = Windows(sequences, self.table.end, self.shape)
                num_windows += len(windows)
                for embedding_rows, classes, loss_mask in self._examples(
                    windows, rng.permutation(len(windows))
                ):
                    forward_pass = Pass(
                        weights, embedding_rows, self.shape, spent=forward_pass
                    )
                    active_rows, gradients = forward_pass.gradients(classes, loss_mask)
                    embedding_optimiser.step_rows(
                        active_rows, gradients.embedding, learning_rate
                    )
                    layer_optimiser.step(
                        np.concatenate(gradients[1:], axis=None), learning_rate
                    )
            delta = np.rint((flat_weights - self.weights.flat()) / _WEIGHT_UNIT).astype(
                np.int64
            )
            return np.append(delta, 1) * num_windows

        sums = sum_partition_arrays(
            pieces, train_partition, (self.weights.flat().size + 1,)
        )
        return replace(
            self,
            weights=self.weights.moved(sums[:-1] * _WEIGHT_UNIT / max(sums[-1], 1)),
        )

    def _examples(
        self, windows: Windows, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the embedding rows, target classes and loss mask of each training batch."""
        for chunk in _slices(len(order), _BATCHES_PER_LOOKUP * _WINDOWS_PER_BATCH):
            input_ids, target_ids, loss_mask = windows.take(order[chunk])
            embedding_rows = self.table.rows.take(input_ids)
            classes = self.table.classes.take(target_ids)
            for batch in _slices(len(input_ids), _WINDOWS_PER_BATCH):
                yield embedding_rows[batch], classes[batch], loss_mask[batch]


def score_texts(
    docs: DataFrame,
    held_out: Column,
    subwords: Subwords,
    shape: ModelShape = ModelShape(),
) -> DataFrame:
    """Score each row's ``text`` with models trained on the rows where ``held_out`` is false or null.

    Returns ``doc_id``, ``held_out``, the columns of ``Unigrams.with_scores`` and the attention model's log10
    probability, ``score``. Null texts and texts without words consist of just the end-of-sequence token. Rows are not
    deduplicated for training or scoring, null ids are kept, and other columns are ignored. Without training rows, all
    tokens are equally likely. Texts are scored window by window without truncation, and empty input gives empty output.
    """
    texts = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    unigrams = Unigrams.fit(texts.filter(~col("held_out")))
    features = map_words(
        "text",
        pieces=subwords.spelling_with(unigrams.frequent_words),
        tally=unigrams.tally,
    )
    encoded = with_struct_fields(texts, features, "pieces", "tally").drop("text")
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    model = AttentionModel.fit(encoded.filter(~col("held_out")), subwords, shape)
    scored = unigrams.with_scores(
        encoded.withColumn("score", model.score()).drop("pieces")
    )
    return scored.select(*scored.drop("score").columns, "score")


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return every document's log10 probability, training on 80% of the corpus; the rest are marked ``held_out``."""
    return score_texts(
        read_corpus(spark, data_dir), in_fold(5, 1), Subwords.load(vocabulary)
    )


def _slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _iter_sequence_blocks(encoded: pa.Array) -> Iterator[list[np.ndarray]]:
    for block in iter_block_slices(encoded, _SHUFFLE_BUFFER_BYTES):
        yield [np.frombuffer(ids, ID_TYPE) for ids in encoded[block].to_pylist()]
