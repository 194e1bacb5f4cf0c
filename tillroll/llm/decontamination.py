"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A document contains an item if it has at least a given fraction of the item's distinct word shingles. Comparing two
equal-length signatures would estimate Jaccard similarity, which is near zero for a short item in a long document. The
search is therefore asymmetric:

- Items are partitioned by shingle count, in powers of two.
- An item's signature is its ``k`` smallest shingle hashes. Each partition sets ``k`` slightly above the number of
  missing shingles allowed for its largest item.
- A document's sketch for a partition is all its hashes up to the maximum hash in that partition's signatures, so it
  grows with the document. Documents too short to contain the partition's smallest item skip the partition.
- A pair is a candidate if the signature hashes missing from the sketch do not exceed the item's total allowed misses.
  This filter has no false negatives, and candidates are then verified against the exact shingles.

Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillroll.llm.corpus import plain_text, read_corpus
from tillroll.llm.tasks import iter_block_slices, map_texts
from tillroll.llm.tokens import Tokens, splitmix64
from tillroll.operators.lookup import join_lookup

# Signature hashes beyond the allowed misses, so that a single chance hit does not produce a candidate.
_CONFIRMATIONS = 3

# Index memory per item, excluding its text.
_ITEM_OVERHEAD_BYTES = 64

_MATCH = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])


@dataclass(frozen=True)
class ContainmentSearch:
    """Searches whole documents (``text``) for the items (``item_id``, ``text``) of a benchmark.

    The benchmark is sent to tasks in blocks of at most ``block_bytes`` plus one item. The documents are scanned once
    per block, and each task holds one block in memory.

    An item with fewer than ``shingle_words`` words must occur in full. Null texts and texts without words, on either
    side, never match. Duplicate items count once, duplicate document rows each get the same result, and null ids are
    passed through. Other columns do not affect matching. If either table is empty, there are no matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words must be positive"
            )

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row of ``doc_id``, ``item_id`` and ``containment`` for each item that a document contains."""
        match_dfs = [
            docs.select("doc_id", inline(matches))
            for matches in self._matches(benchmark)
        ]
        return reduce(DataFrame.unionByName, match_dfs)

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark item, unchanged.

        Chained filters would run in one task and hold every block in memory. So only the last block is a filter; the
        others produce digests of matching texts for an anti join. Texts are shuffled only if there are many digests.
        """
        *earlier, last = self._matches(benchmark)
        filtered = docs.filter(F.size(last) == 0)
        if not earlier:
            return filtered
        digest = unhex(sha2(plain_text(), 256)).alias("digest")
        flagged = reduce(
            DataFrame.unionByName,
            [docs.filter(F.size(matches) > 0).select(digest) for matches in earlier],
        )
        keyed_docs = filtered.select(digest, struct("*").alias("document"))
        return join_lookup(
            keyed_docs, flagged.distinct(), ["digest"], "left_anti"
        ).select("document.*")

    def least_shared(self, num_shingles: int) -> int:
        """Return the minimum number of an item's shingles that a document must have to match."""
        return ceil(Fraction(str(self.threshold)) * num_shingles)

    def _matches(self, benchmark: DataFrame) -> Iterator[Column]:
        """Yield one column per benchmark block, holding each document's matches in that block."""
        items = benchmark.select(
            col("item_id").cast("bigint"), plain_text().alias("text")
        ).distinct()
        item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
        for num_blocks in (1 << exponent for exponent in count()):
            block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
            too_large = F.sum(item_bytes) - F.max(item_bytes) > self.block_bytes
            if (
                items.groupBy(block_col)
                .agg(too_large.alias("too_large"))
                .filter("too_large")
                .isEmpty()
            ):
                break
        for block_id in range(num_blocks):
            index = _Index(
                self, items.filter(block_col == block_id).toArrow().sort_by("item_id")
            )
            yield map_texts(
                index.search,
                "text",
                "array<struct<item_id: bigint, containment: double>>",
            )


class _Partition:
    """The signatures of items with the same shingle width and similar shingle counts, as a table sorted by hash."""

    def __init__(
        self,
        search: ContainmentSearch,
        width: int,
        sorted_hashes: dict[int, np.ndarray],
    ):
        sizes = np.array([len(hashes) for hashes in sorted_hashes.values()])
        allowed_misses = sizes - [search.least_shared(size) for size in sizes.tolist()]
        lengths = np.minimum(sizes, allowed_misses.max() + _CONFIRMATIONS)
        signatures = np.concatenate(
            [hashes[:length] for hashes, length in zip(sorted_hashes.values(), lengths)]
        )
        order = np.argsort(signatures)
        self.width = width
        self.least_words = (sizes - allowed_misses).min() + width - 1
        self.items = np.array(list(sorted_hashes))
        self.needed_hits = lengths - allowed_misses
        self.hashes = signatures[order]
        self.holders = np.repeat(np.arange(len(sizes)), lengths)[order]

    def candidates(
        self, tokens: Tokens, hashes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text, item) pairs that pass the signature filter, given every shingle's hash and text index."""
        sketch = np.flatnonzero(
            (hashes <= self.hashes[-1]) & (tokens.counts >= self.least_words)[text_ids]
        )
        hits = sketch[
            self.hashes[np.searchsorted(self.hashes, hashes[sketch])] == hashes[sketch]
        ]
        for text_id in np.unique(text_ids[hits]).tolist():
            matched = np.unique(hashes[hits[text_ids[hits] == text_id]])
            ranges = zip(
                np.searchsorted(self.hashes, matched, "left"),
                np.searchsorted(self.hashes, matched, "right"),
            )
            indices, counts = np.unique_counts(
                np.concatenate([self.holders[start:end] for start, end in ranges])
            )
            yield from (
                (text_id, item)
                for item in self.items[
                    indices[counts >= self.needed_hits[indices]]
                ].tolist()
            )


class _Index:
    """An index over one benchmark block: its size partitions, and its texts for exact verification."""

    def __init__(self, search: ContainmentSearch, items: pa.Table):
        self._search = search
        self._item_ids = items["item_id"].to_pylist()
        self._phrases: list[str] = []
        by_size: dict[tuple[int, int], dict[int, np.ndarray]] = {}
        texts = items["text"].combine_chunks()
        for block in iter_block_slices(texts):
            tokens = Tokens(texts[block])
            for text_id, word_hashes in enumerate(
                np.split(tokens.hashes, tokens.bounds[1:-1])
            ):
                self._phrases.append(" ".join(tokens.words_of(text_id)))
                if width := min(search.shingle_words, len(word_hashes)):
                    hashes = np.unique(_shingle_hashes(word_hashes, width))
                    by_size.setdefault((width, len(hashes).bit_length()), {})[
                        block.start + text_id
                    ] = hashes
        self._partitions = [
            _Partition(search, width, members)
            for (width, _), members in sorted(by_size.items())
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for width, partitions in groupby(
            self._partitions, lambda partition: partition.width
        ):
            hashes = _shingle_hashes(tokens.hashes, width)
            text_ids = tokens.owners[: len(hashes)]
            within_text = text_ids == tokens.owners[width - 1 :]
            hashes, text_ids = hashes[within_text], text_ids[within_text]
            pairs = sorted(
                pair
                for partition in partitions
                for pair in partition.candidates(tokens, hashes, text_ids)
            )
            for text_id, text_pairs in groupby(pairs, lambda pair: pair[0]):
                matches[text_id] += self._verified(
                    tokens.words_of(text_id), width, [item for _, item in text_pairs]
                )
        return pa.array(matches, pa.list_(_MATCH))

    def _verified(
        self, words: list[str], width: int, items: list[int]
    ) -> Iterator[tuple[int | None, float]]:
        doc_shingles = _shingles(words, width)
        for item in items:
            item_shingles = _shingles(self._phrases[item].split(" "), width)
            overlap = len(item_shingles & doc_shingles)
            if overlap >= self._search.least_shared(len(item_shingles)):
                yield self._item_ids[item], overlap / len(item_shingles)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, item) pair where the document has at least 80% of the item's five-word shingles."""
    return ContainmentSearch().find(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(0, len(word_hashes) - width + 1)
    factors = splitmix64(np.arange(width)) | np.uint64(1)
    return splitmix64(
        sum(
            word_hashes[i : i + num_shingles] * factor
            for i, factor in enumerate(factors)
        )
    )


def _shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(width))))
