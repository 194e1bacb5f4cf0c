"""Mix sources to target weights, producing output shards that are each representative of the whole mix.

Each source is read as a stream of whole documents in random order, repeating for further epochs until its target is
reached. The stream is split into blocks of a fixed word count, which gives the source an exact block quota. Quotas
are allocated to shards through a binary tree: each node samples its left child's blocks from the multivariate
hypergeometric distribution, which is equivalent to shuffling all blocks (Sanders et al., 2018). Each shard then owns
a disjoint range of each source's permuted blocks, and shuffles their documents.

Every shard recomputes its own path from the root using per-node seeds, so the full tree is never held in memory.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle
from math import ceil, gcd, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tillroll.llm.corpus import (
    WORD_PATTERN,
    lookup_documents,
    document_key,
    plain_text,
    read_corpus,
)
from tillroll.llm.tasks import Batches, map_batches
from tillroll.session import materialize

Weights = Mapping[str | None, float]

# NumPy's sampler requires fewer than 10**9 items, so the block size grows if a mix would exceed this many blocks.
_MAX_BLOCKS = 900_000_000

_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_number": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "buckets": pa.int64(),
    }
)


def tiered_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 5, 2, 1 to the sources in order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_epochs: int
) -> list[float]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` times its size and redistributing the rest."""
    targets = [0.0] * len(sizes)
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            max_epochs * sizes[source], budget * shares[source] / remaining_weight
        )
        targets[source] = float(target)
        budget -= target
        remaining_weight -= shares[source]
    return targets


def shard_ranges(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's start offset and block count within each source's permuted blocks."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_blocks = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_blocks)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document texts.

    ``documents`` has each document's ``key``, ``source``, ``size``, ``source_size`` and ``target``. ``draws`` has a
    row for each time a document is sampled: ``key``, ``size``, ``epoch``, ``shard`` and ``shuffle_key``.
    """

    documents: DataFrame
    draws: DataFrame


@dataclass(frozen=True)
class Mixer:
    """Mixes documents (``doc_id``, ``source``, ``text``) so each source's word count is proportional to its weight.

    ``weights`` maps sources to weights, or is a function that builds the mapping from the sources in code point order
    with null last. Sources without a weight are excluded. The mix has ``budget_ratio`` times the input's word count,
    unless that would sample a document more than ``max_epochs`` times. Documents are never truncated, so a source
    misses its target by at most half of the shortest document that did not fit. Input with more than ``max_sources``
    sources is rejected, because the sources table is broadcast.

    The result does not depend on input partitioning. A null source is treated as a separate source, and null ids are
    allowed. Texts that are null or have no words are never sampled. Rows are deduplicated on all three columns. Ties
    between documents that fit equally well are broken by the seeded order, and empty input gives an empty mix.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights] = tiered_weights
    budget_ratio: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    shard_words: int = 1 << 22
    seed: int = 0
    max_sources: int = 100_000

    def __post_init__(self):
        if (
            min(self.max_epochs, self.block_words, self.shard_words) < 1
            or min(self.budget_ratio, self.seed) < 0
        ):
            raise ValueError(
                "max_epochs, block_words and shard_words must be positive, and no setting negative"
            )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows in training order, with ``epoch``, ``shard`` and a within-shard ``shuffle_key``.

        Existing columns with these names are replaced.
        """
        draws = self.plan(docs).draws.drop("size")
        return lookup_documents(docs, document_key("source", "text"), draws).orderBy(
            "shard", "shuffle_key"
        )

    def plan(self, docs: DataFrame) -> MixPlan:
        """Build the sampling plan. Texts are read once, to count their words, and are not shuffled."""
        spark = docs.sparkSession
        size = (
            regexp_count(plain_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
        )
        doc_sizes = docs.select(
            document_key("source", "text").alias("key"),
            col("source").cast("string"),
            size,
        )
        doc_sizes = materialize(doc_sizes.distinct())
        sources = self._sources(doc_sizes)
        source_lookup = broadcast(
            spark.createDataFrame(sources).withColumnRenamed("source", "name")
        )
        documents = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))

        targets = sources["target"].to_numpy()
        block_words = max(self.block_words, ceil(targets.sum() / _MAX_BLOCKS))
        quotas = np.ceil(targets / block_words).astype(np.int64)
        schedule = self._schedule(
            spark, quotas, shards=ceil(targets.sum() / self.shard_words)
        )
        sampled = _sample_documents(self._streams(documents)).withColumn(
            "block", expr(f"position div {block_words}")
        )
        # Force a sort-merge join: the schedule grows with the mix, but compresses so well that Spark underestimates it.
        draws = sampled.join(schedule.hint("merge"), ["source_number", "block"]).select(
            "key",
            "size",
            "epoch",
            "shard",
            xxhash64("key", "epoch", lit(self.seed)).alias("shuffle_key"),
        )
        return MixPlan(
            documents.select("key", "source", "size", "source_size", "target"), draws
        )

    def _sources(self, doc_sizes: DataFrame) -> pa.Table:
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("size"), F.count("*").alias("documents")
        )
        rows = sorted(
            totals.take(self.max_sources + 1),
            key=lambda row: (row.source is None, row.source),
        )
        if len(rows) > self.max_sources:
            raise ValueError(f"the documents have more than {self.max_sources} sources")
        names = [row.source for row in rows]
        sizes = [row.size for row in rows]
        weights = self.weights(names) if callable(self.weights) else self.weights
        budget = Fraction(str(self.budget_ratio)) * sum(sizes)
        targets = source_targets(
            sizes, [weights.get(name, 0) for name in names], budget, self.max_epochs
        )
        buckets = [isqrt(row.documents) for row in rows]
        return pa.table(
            [names, range(len(rows)), sizes, targets, buckets], schema=_SOURCES_SCHEMA
        )

    def _streams(self, documents: DataFrame) -> DataFrame:
        """Order each source randomly, by ``bucket`` and the ``ticket`` hash, and add each document's ``start`` offset."""
        sort_key = xxhash64("key", lit(self.seed))
        bucketed = documents.filter(col("size") > 0).withColumns(
            {"bucket": pmod(sort_key, "buckets"), "ticket": sort_key}
        )
        streams = bucketed.select(
            "key", "size", "source_number", "source_size", "target", "bucket", "ticket"
        )
        return materialize(_with_start_offsets(streams))

    def _schedule(
        self, spark: SparkSession, quotas: np.ndarray, shards: int
    ) -> DataFrame:
        """Assign a ``shard`` to each ``block`` of each ``source_number``."""
        seed = self.seed
        # A stride that is coprime to a source's block count visits each block exactly once.
        candidates = (
            np.random.default_rng(seed).integers(np.maximum(quotas, 1)).tolist()
        )
        strides = np.array(
            [
                _next_coprime(start, quota)
                for start, quota in zip(candidates, quotas.tolist())
            ],
            np.int64,
        )

        def assign_blocks(batches: Batches) -> Batches:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                offsets, counts = shard_ranges(quotas, shards, shard, seed)
                sources = np.repeat(np.arange(len(quotas)), counts)
                indices = (
                    np.arange(len(sources))
                    + (offsets - (np.cumsum(counts) - counts))[sources]
                )
                columns = [
                    sources,
                    indices * strides[sources] % quotas[sources],
                    np.full(len(sources), shard),
                ]
                yield pa.record_batch(
                    columns, names=["source_number", "block", "shard"]
                )

        return map_batches(
            spark.range(shards),
            assign_blocks,
            "source_number bigint, block bigint, shard bigint",
        )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``) for a mix of 150% of the corpus with source weights 5, 2, 1."""
    plan = Mixer().plan(read_corpus(spark, data_dir))
    sampled_words = plan.draws.groupBy("key").agg(F.sum("size").alias("taken"))
    return plan.documents.join(sampled_words, "key", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def _with_start_offsets(documents: DataFrame) -> DataFrame:
    """Add ``start``, the cumulative word count of the given documents that precede each one within its source.

    A source of n documents is summed in about √n buckets of √n, so no task processes a whole source.
    """
    bucket_keys = ["source_number", "bucket"]
    bucket_end = F.sum(F.sum("size")).over(
        Window.partitionBy("source_number").orderBy("bucket")
    )
    bucket_starts = documents.groupBy(*bucket_keys).agg(
        (bucket_end - F.sum("size")).alias("start")
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", "key")
    ) - col("size")
    return documents.join(bucket_starts, bucket_keys).withColumn(
        "start", col("start") + offset_in_bucket
    )


def _sample_documents(streams: DataFrame) -> DataFrame:
    """Return a row for each ``epoch`` in which a document is sampled, with its ``position`` in the source's stream.

    Documents that would exceed the target are skipped, and sampling continues until none in that epoch fits. The
    shortest remaining document is then appended if it brings the total closer to the target.
    """
    streams = streams.withColumn("goal", floor("target")).withColumns(
        {
            "last_epoch": expr("goal div source_size"),
            "rest": col("goal") % col("source_size"),
        }
    )
    columns = ["source_number", "key", "size", "epoch", "position"]
    fits = col("start") + col("size") <= col("rest")
    position = col("epoch") * col("source_size") + col("start")
    sampled = streams.withColumn(
        "epoch", explode(sequence(lit(0), "last_epoch"))
    ).withColumn("position", position)
    sampled = sampled.filter(fits | (col("epoch") < col("last_epoch"))).select(columns)

    remaining = streams.filter(~fits).withColumnRenamed("last_epoch", "epoch")
    ends = remaining.groupBy("source_number").agg(F.min(position).alias("end"))
    candidate_cols = [
        "source_number",
        "key",
        "size",
        "epoch",
        "target",
        "bucket",
        "ticket",
    ]
    size = col("size")
    gap = col("target") - col("end")
    # Each pass stops at a random document and eliminates all that are at least as long, so a few passes are enough.
    while True:
        candidates = materialize(
            remaining.select(candidate_cols)
            .join(broadcast(ends), "source_number")
            .filter(size < 2 * gap)
        )
        fitting = candidates.filter(size <= gap)
        if fitting.isEmpty():
            break
        positioned = materialize(_with_start_offsets(fitting)).withColumn(
            "position", col("end") + col("start")
        )
        added = positioned.filter(col("start") + size <= gap)
        overflow = positioned.filter(col("start") + size > gap)
        sampled = sampled.unionByName(added.select(columns))
        remaining = overflow.select(candidate_cols).unionByName(
            candidates.filter(size > gap).select(candidate_cols)
        )
        all_ends = candidates.select("source_number", "end").union(
            added.select("source_number", col("position") + size)
        )
        ends = all_ends.groupBy("source_number").agg(F.max("end").alias("end"))
    shortest = min_by(
        struct(*columns), struct("size", "bucket", "ticket", "key")
    ).alias("shortest")
    last_docs = (
        candidates.withColumnRenamed("end", "position")
        .groupBy("source_number")
        .agg(shortest)
    )
    return sampled.unionByName(last_docs.select("shortest.*"))


def _next_coprime(start: int, modulus: int) -> int:
    return next(number for number in count(start) if gcd(number, modulus) == 1)
