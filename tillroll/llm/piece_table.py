"""Estimate each subword piece's class and within-class probability from corpus counts.

A network that predicts classes cannot distinguish pieces within a class. Pieces are therefore clustered by the pieces
that precede them (Dhillon, Mallela and Kumar, 2003), which groups them by language and by position within a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.subwords import ID_TYPE, Subwords
from tillroll.llm.tasks import Batches, iter_block_slices, sum_partition_arrays

# A piece's context is the previous piece's frequency rank modulo this value, so vocabulary size bounds all tables.
CONTEXTS = 256

_TOKEN_SMOOTHING = 0.05

# Each class's context counts are smoothed with this many pseudo-counts, distributed as in the whole corpus.
_CLASS_SMOOTHING = 50
_CLUSTERING_STEPS = 25


@dataclass(frozen=True)
class PieceTable:
    """Maps each piece id to its embedding row and class. The last id is the end-of-text marker.

    Rows are ordered by descending frequency, and all unseen pieces share the last row. ``log_shares`` holds a piece's
    within-class log probability, indexed by row and context.
    """

    rows: np.ndarray
    classes: np.ndarray
    class_shares: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def fit(cls, encoded: DataFrame, subwords: Subwords, classes: int) -> "PieceTable":
        """Count the ids in the ``pieces`` column, overall and by context, and build at most ``classes`` classes."""
        pieces = encoded.select("pieces")
        end_id = len(subwords.pieces)

        def count_pieces(batches: Batches) -> np.ndarray:
            counts = np.zeros(end_id + 1, np.int64)
            for ids in _iter_delimited_ids(batches, end_id):
                counts += np.bincount(ids[1:], minlength=end_id + 1)
            return counts

        totals = sum_partition_arrays(pieces, count_pieces, (end_id + 1,))
        rows = np.minimum(
            np.argsort(np.argsort(-totals, stable=True)), np.count_nonzero(totals)
        )
        shape = (int(rows.max()) + 1, CONTEXTS)

        def count_by_context(batches: Batches) -> np.ndarray:
            counts = np.zeros(shape, np.int64)
            row_starts = rows * CONTEXTS
            contexts = rows % CONTEXTS
            for ids in _iter_delimited_ids(batches, end_id):
                np.add.at(
                    counts.ravel(),
                    row_starts.take(ids[1:]) + contexts.take(ids[:-1]),
                    1,
                )
            return counts

        return cls.from_counts(
            rows, sum_partition_arrays(pieces, count_by_context, shape), classes
        )

    @classmethod
    def from_counts(
        cls, rows: np.ndarray, counts: np.ndarray, classes: int
    ) -> "PieceTable":
        """Build the table from counts by row and context, with Witten-Bell (1991) smoothing towards unigram counts."""
        assignments = cluster_rows(counts.astype(float), classes)
        piece_mass = counts.sum(axis=1) + _TOKEN_SMOOTHING
        class_mass = np.bincount(assignments, piece_mass * np.bincount(rows))
        backoff_mass = _sum_by_class(counts > 0, assignments) + 1
        probs = (
            backoff_mass[assignments] * (piece_mass / class_mass[assignments])[:, None]
        )
        probs += counts
        probs /= (_sum_by_class(counts, assignments) + backoff_mass)[assignments]
        return cls(
            rows,
            assignments[rows],
            class_mass / class_mass.sum(),
            np.log(probs, dtype=np.float32),
        )

    @property
    def end(self) -> int:
        return len(self.rows) - 1

    def log_within(self, ids: np.ndarray, previous_ids: np.ndarray) -> np.ndarray:
        """Return the natural log of each id's within-class probability, given the previous id."""
        return self.log_shares.take(
            self.rows.take(ids) * CONTEXTS + self._contexts.take(previous_ids)
        )

    @cached_property
    def _contexts(self) -> np.ndarray:
        return (self.rows % CONTEXTS).astype(np.min_scalar_type(CONTEXTS - 1))


def cluster_rows(counts: np.ndarray, classes: int) -> np.ndarray:
    """Cluster rows of counts by k-means under Kullback-Leibler divergence, returning consecutive class ids from 0.

    Each class is seeded with the row that the previous classes fit worst. Ties go to the first row or class.
    """
    prior = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])

    def to_log_probs(sums: np.ndarray) -> np.ndarray:
        return np.log(
            (sums + _CLASS_SMOOTHING * prior)
            / (sums.sum(axis=-1, keepdims=True) + _CLASS_SMOOTHING)
        )

    self_loglik = np.vecdot(counts, to_log_probs(counts))
    best_loglik = counts @ np.log(prior)
    seeds = []
    for _ in range(classes):
        seeds.append(np.argmax(self_loglik - best_loglik))
        best_loglik = np.maximum(best_loglik, counts @ to_log_probs(counts[seeds[-1]]))
    sums = counts[np.unique(seeds)]
    for _ in range(_CLUSTERING_STEPS):
        assignments = np.unique_inverse(
            (counts @ to_log_probs(sums).T).argmax(axis=1)
        ).inverse_indices
        sums = _sum_by_class(counts, assignments)
    return assignments


def _sum_by_class(counts: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            counts[assignments == class_id].sum(axis=0)
            for class_id in range(assignments.max() + 1)
        ]
    )


def _iter_delimited_ids(batches: Batches, end_id: int) -> Iterator[np.ndarray]:
    """Yield the ids of one block of texts at a time, with ``end_id`` before, between and after the texts."""
    delimiter = np.array(end_id, ID_TYPE).tobytes()
    for batch in batches:
        for block in iter_block_slices(batch["pieces"]):
            yield np.frombuffer(
                delimiter.join([b"", *batch["pieces"][block].to_pylist(), b""]), ID_TYPE
            )
