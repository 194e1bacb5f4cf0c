"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, and each segment is the key of one hash table. Fingerprints with a small
Hamming distance have an even smaller distance in at least one segment, so it is enough to probe a small Hamming
ball around each segment and verify the full distance of the candidates.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    lpad,
    posexplode,
    shiftrightunsigned,
    when,
)
from xxhash import xxh64_intdigest

from tillroll.llm.classes import distinct_nodes, with_component_ids
from tillroll.llm.corpus import lookup_documents, document_key, read_corpus
from tillroll.llm.tasks import map_texts
from tillroll.operators.lookup import join_lookup
from tillroll.session import materialize

BITS = 64
HASH_SEED = 42

_BUCKET_KEYS = ["segment", "value"]


@dataclass(frozen=True)
class SimHash:
    """Groups documents (``doc_id``, ``text``) into connected components of similar fingerprints.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. ``segments`` and
    ``bucket_limit`` only tune the search and do not affect the resulting groups.

    Null texts and texts without words get fingerprint zero and are matched like any other. Texts are never truncated.
    A bit that is set in exactly half the hashes is 0. Other columns are ignored, and empty input gives empty output.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    bucket_limit: int = 64

    def __post_init__(self):
        if (
            self.segments < 2
            or BITS % self.segments
            or self.max_distance < 0
            or self.shingle_words < 1
        ):
            raise ValueError(
                "segments must be 2, 4, 8 and so on, max_distance at least 0 and shingle_words at least 1"
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Compute the 64-bit fingerprint: the bitwise majority of the shingles' XXH64 hashes, including duplicates.

        Words are split on ASCII whitespace and ASCII-lowercased. A text with too few words is a single shingle.
        """
        return map_texts(self._fingerprint_block, text, "bigint")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` (the group's minimum id).

        Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
        """
        return self._with_leaders(docs).select(
            "key.doc_id",
            lower(lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
            col("leader.doc_id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one unmodified row per group, choosing the lowest ``doc_id`` with nulls last."""
        leader_keys = (
            self._with_leaders(docs)
            .filter(col("key") == col("leader"))
            .select("key")
            .distinct()
        )
        return lookup_documents(docs, document_key("text"), leader_keys)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough edges (``a``, ``b``) to connect all similar values of ``node``, which must be distinct.

        Buckets with more than ``bucket_limit`` fingerprints, typical of large near-duplicate groups, skip pairwise
        comparison. Their members, and all fingerprints that would probe them, use a meet-in-the-middle search instead.
        """
        entries = self._entries(fingerprints)
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count()
        hot_probes = self._probes(bucket_sizes.filter(col("count") > self.bucket_limit))
        hot_neighbours = hot_probes.groupBy("segment", col("probe").alias("value")).agg(
            bool_or(col("probe") == col("value")).alias("crowded")
        )
        entries = materialize(
            join_lookup(
                entries, hot_neighbours, _BUCKET_KEYS, "left", counts=bucket_sizes
            )
        )
        sparse_entries = entries.filter(~col("crowded").eqNullSafe(True)).drop(
            "crowded"
        )
        dense_nodes = entries.filter(isnotnull("crowded")).select("node").distinct()
        return (
            self._table_links(sparse_entries)
            .unionByName(self._halfway_links(dense_nodes))
            .distinct()
        )

    def _fingerprint_block(self, texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), BITS), bool)
        for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            words = text.lower().split()
            shingles = zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
            majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
        return pa.array(np.packbits(majority_bits).view("<i8"))

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        members = materialize(
            docs.select(
                document_key("text").alias("key"), self.fingerprint().alias("node")
            )
        )
        nodes = distinct_nodes(members)
        return with_component_ids(members, nodes, self.links(nodes))

    def _radii(self) -> list[int]:
        """Return each hash table's search radius. A pair outside every radius exceeds ``max_distance``."""
        radius, remainder = divmod(self.max_distance, self.segments)
        radii = [radius - (segment > remainder) for segment in range(self.segments)]
        return [radius for radius in radii if radius >= 0]

    def _entries(self, fingerprints: DataFrame) -> DataFrame:
        width = BITS // self.segments
        segment_values = [
            shiftrightunsigned("node", segment * width).bitwiseAND((1 << width) - 1)
            for segment in range(len(self._radii()))
        ]
        return fingerprints.select(
            "node", posexplode(array(*segment_values)).alias(*_BUCKET_KEYS)
        )

    def _probes(self, entries: DataFrame) -> DataFrame:
        """Explode each entry into one row per ``probe`` in the Hamming ball around its value."""
        masks_by_segment = array(
            *[_hamming_ball(BITS // self.segments, radius) for radius in self._radii()]
        )
        exploded = entries.withColumn(
            "flips", explode(masks_by_segment[col("segment")])
        )
        return exploded.withColumn("probe", col("value").bitwiseXOR(col("flips")))

    def _table_links(self, entries: DataFrame) -> DataFrame:
        # Matching is symmetric, so only the larger of two values needs to probe for the other.
        probes = self._probes(entries).filter(col("probe") <= col("value"))
        queries = probes.select(
            "segment", col("probe").alias("value"), col("node").alias("seeker")
        )
        distance = bit_count(col("node").bitwiseXOR(col("seeker")))
        return _canonical_pairs(
            queries.join(entries, _BUCKET_KEYS).filter(
                distance.between(1, self.max_distance)
            ),
            "seeker",
        )

    def _halfway_links(self, fingerprints: DataFrame) -> DataFrame:
        """Find edges by meet-in-the-middle: similar fingerprints share a midpoint and link to that midpoint's hub.

        The work per fingerprint is constant, and each window partition is bounded by the size of the Hamming ball.
        """
        inner_radius = self.max_distance // 2
        probes = fingerprints.withColumn(
            "flips", explode(_hamming_ball(BITS, self.max_distance - inner_radius))
        )
        midpoint_window = Window.partitionBy(col("node").bitwiseXOR(col("flips")))
        hub = F.min(when(bit_count("flips") <= inner_radius, col("node"))).over(
            midpoint_window
        )
        return _canonical_pairs(
            probes.withColumn("hub", hub).filter(col("node") != col("hub")), "hub"
        )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a maximum Hamming distance of 2."""
    return SimHash().groups(read_corpus(spark, data_dir))


def _hamming_ball(width: int, radius: int) -> Column:
    """Return an array literal of all ``width``-bit masks with at most ``radius`` bits set."""
    bit_positions = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    masks = np.array(
        [reduce(lambda mask, bit: mask | 1 << bit, bits, 0) for bits in bit_positions],
        np.uint64,
    )
    return lit(masks.view(np.int64))


def _canonical_pairs(matches: DataFrame, other_col: str) -> DataFrame:
    return matches.select(
        least("node", other_col).alias("a"), greatest("node", other_col).alias("b")
    )
