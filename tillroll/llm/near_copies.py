"""Group near-duplicates in a training sample with MinHash (Broder, 1997), so each group counts once in training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tillroll.llm.tasks import map_texts
from tillroll.llm.tokens import Tokens, splitmix64

# Minimum estimated Jaccard similarity of their shingles for two texts to be near-duplicates.
_MIN_SIMILARITY = 0.5
_SHINGLE_WORDS = 3

# One odd multiplier per hash in a signature. Each LSH band consists of two adjacent hashes.
_HASH_MULTIPLIERS = splitmix64(np.arange(64)).astype(np.uint32) | 1


def with_near_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each distinct text's near-duplicate ``group`` within its ``label``, and the group size as ``copies``.

    Signatures (256 bytes per text) are collected to the driver, so use this on a sample rather than a full corpus.
    """
    keyed = examples.withColumn("example", xxhash64("text", "label"))
    signature = map_texts(_minhash_signatures, "text", "binary").alias("signature")
    collected = keyed.select("example", "label", signature).toArrow().sort_by("example")
    signatures = np.frombuffer(
        b"".join(collected["signature"].to_pylist()), np.uint32
    ).reshape(-1, len(_HASH_MULTIPLIERS))
    unique = np.unique_all(
        2 * _group_representatives(signatures) + collected["label"].to_numpy()
    )
    groups = unique.inverse_indices
    table = pa.table(
        {
            "example": collected["example"].to_numpy(),
            "group": groups,
            "copies": unique.counts[groups],
        }
    )
    return keyed.join(
        broadcast(examples.sparkSession.createDataFrame(table)), "example"
    ).drop("example")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    tokens, signatures = Tokens(texts), []
    for word_hashes in np.split(tokens.hashes, tokens.bounds[1:-1]):
        shingles = word_hashes
        for offset in range(1, min(_SHINGLE_WORDS, len(word_hashes))):
            shingles = splitmix64(shingles[:-1]) + word_hashes[offset:]
        hashes = _HASH_MULTIPLIERS[:, None] * shingles.astype(np.uint32)
        signatures.append(hashes.min(axis=1, initial=np.iinfo(np.uint32).max).tobytes())
    return pa.array(signatures, pa.binary())


def _group_representatives(signatures: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's group, using union-find.

    For every LSH band, each row is compared with the first row in its bucket.
    """
    parents = list(range(len(signatures)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    for band in signatures.view(np.uint64).T:
        buckets = np.unique_all(band)
        first_in_bucket = buckets.indices[buckets.inverse_indices]
        rows = np.flatnonzero(first_in_bucket != np.arange(len(first_in_bucket)))
        rows = rows[
            (signatures[rows] == signatures[first_in_bucket[rows]]).mean(axis=1)
            >= _MIN_SIMILARITY
        ]
        for pair in zip(rows.tolist(), first_in_bucket[rows].tolist()):
            low_root, high_root = sorted(map(find_root, pair))
            parents[high_root] = low_root
    return np.fromiter(map(find_root, range(len(parents))), np.int64)
