"""A smoothed unigram model of the full corpus, used as the baseline for a language model."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    octet_length,
)

from tillroll.llm.corpus import plain_text
from tillroll.llm.subwords import WORD_BLOCK_BYTES, WordFunction, TokenizedBlock
from tillroll.llm.tasks import Batches, iter_block_slices, map_batches
from tillroll.session import materialize

SMOOTHING = 0.5

_MAX_FREQUENT_WORD_BYTES = 40
_WORD_STATS_SCHEMA = "struct<words: bigint, known: bigint, log_counts: double, rare: array<struct<word: string, times: bigint>>>"


@dataclass(frozen=True)
class Unigrams:
    """Exact word counts, plus one end-of-text token per text.

    Only the ``frequent`` words are broadcast; the rest of the vocabulary stays in the ``rare`` DataFrame. This
    removes most rows and all hot keys from the join.
    """

    frequent: pa.Table
    rare: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame, max_frequent: int = 1 << 19) -> "Unigrams":
        """Count all words in ``text``. ``max_frequent`` limits the broadcast size and does not affect results."""
        partials = map_batches(
            docs.select(plain_text().alias("text")),
            _count_words,
            "word string, count bigint",
        )
        # Counts are already aggregated per block, so map-side aggregation before the shuffle would gain little.
        counts = materialize(
            partials.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        tier = length(F.bin("count"))
        tiers = counts.groupBy(tier.alias("tier")).agg(
            count("*").alias("words"), F.sum("count").alias("tokens")
        )
        tiers = sorted(tiers.collect(), reverse=True)
        cumulative_words = accumulate(row.words for row in tiers)
        top_tiers = [
            row.tier
            for row, num_words in zip(tiers, cumulative_words)
            if num_words <= max_frequent
        ]
        is_frequent = tier.isin(top_tiers) & (
            octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        )
        num_docs = docs.count()
        return cls(
            frequent=counts.filter(is_frequent).toArrow().combine_chunks(),
            rare=counts.filter(~is_frequent),
            ends=num_docs,
            tokens=sum(row.tokens for row in tiers) + num_docs,
            distinct=sum(row.words for row in tiers) + (num_docs > 0),
        )

    @cached_property
    def frequent_words(self) -> pa.Array:
        return self.frequent["word"].combine_chunks()

    @property
    def tally(self) -> WordFunction:
        """A function computing per-text stats for ``with_scores``: sums over frequent words and counts of the rest."""
        frequent_words = self.frequent_words
        log_counts = np.append(
            np.log10(self.frequent["count"].to_numpy() + SMOOTHING), 0
        )

        def compute_word_stats(words: TokenizedBlock) -> pa.Array:
            vocab_indices = words.places_in(frequent_words)
            block_log_counts = log_counts[vocab_indices]
            stride = len(vocab_indices) + 1
            sums = np.array(
                [
                    block_log_counts.take(ids).sum()
                    for ids in np.split(words.indices, words.bounds[1:-1])
                ]
            )
            rare_positions = np.flatnonzero(
                (vocab_indices == len(frequent_words))[words.indices]
            )
            rare_counts = np.diff(np.searchsorted(rare_positions, words.bounds))
            text_keys = np.arange(len(words.bounds)) * stride
            pair_keys = (
                np.repeat(text_keys[:-1], rare_counts) + words.indices[rare_positions]
            )
            pair_keys, pair_counts = np.unique(pair_keys, return_counts=True)
            rare = pa.StructArray.from_arrays(
                [words.distinct.take(pair_keys % stride), pair_counts],
                ["word", "times"],
            )
            rare = pa.ListArray.from_arrays(
                np.searchsorted(pair_keys, text_keys).astype(np.int32), rare
            )
            columns = [
                words.counts.astype(np.int64),
                words.counts - rare_counts,
                sums,
                rare,
            ]
            return pa.StructArray.from_arrays(
                columns, ["words", "known", "log_counts", "rare"]
            )

        return WordFunction(compute_word_stats, _WORD_STATS_SCHEMA)

    def with_scores(self, word_stats: DataFrame) -> DataFrame:
        """Replace ``tally`` and ``row`` (a unique row id) in a materialized DataFrame with four scoring columns.

        ``n_tokens`` counts the words and end token, and ``n_known`` those seen in training. ``train_tokens`` is the
        training total. ``base_score`` sums log10((count + 0.5) / (tokens + 0.5 * (distinct + 1))) over a text's tokens.
        """
        rare_sums = (
            word_stats.select("row", inline("tally.rare"))
            .join(self.rare, "word")
            .groupBy("row")
            .agg(
                F.sum("times").alias("rare_known"),
                F.sum(col("times") * F.log10(col("count") + SMOOTHING)).alias(
                    "rare_log_counts"
                ),
            )
        )
        num_words = col("tally.words")
        num_known = col("tally.known") + coalesce("rare_known", lit(0))
        log_counts = col("tally.log_counts") + coalesce("rare_log_counts", lit(0))
        log_counts += (num_words - num_known) * log10(SMOOTHING) + log10(
            self.ends + SMOOTHING
        )
        return word_stats.join(rare_sums, "row", "left").select(
            *word_stats.drop("row", "tally").columns,
            (num_words + 1).alias("n_tokens"),
            (num_known + int(self.ends > 0)).alias("n_known"),
            lit(self.tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - (num_words + 1) * log10(self.tokens + SMOOTHING * (self.distinct + 1))
            ).alias("base_score"),
        )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for block in iter_block_slices(batch["text"], WORD_BLOCK_BYTES):
            words = TokenizedBlock(batch["text"][block])
            yield pa.record_batch(
                [words.distinct, np.bincount(words.indices)], names=["word", "count"]
            )
