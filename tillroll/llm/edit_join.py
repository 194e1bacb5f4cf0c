"""Near-duplicate detection using LSH banding of edit fingerprints, verified by edit distance (Zhang and Zhang, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillroll.llm.classes import distinct_nodes, with_component_ids
from tillroll.llm.corpus import document_key, plain_text, read_corpus
from tillroll.llm.edit_fingerprints import EditEmbedding
from tillroll.llm.tasks import make_arrow_udf
from tillroll.llm.tokens import to_code_points, splitmix64
from tillroll.operators.components import connected_components
from tillroll.operators.lookup import join_lookup, prefilter_by_keys
from tillroll.session import materialize

# Number of hash bins for each character n-gram size. The binned counts give a lower bound on edit distance.
_NGRAM_BINS = {1: 64, 2: 512}

_BUCKET_KEYS = ["band", "samples"]

# The diagonal algorithm is quadratic in the number of edits, so use the bit-vector algorithm above this threshold.
_DIAGONAL_EDITS = 6


def within_edit_distance(text: str, other: str, max_edits: int) -> bool:
    """Check that the Levenshtein distance is at most ``max_edits``, using the diagonal algorithm (Ukkonen, 1985)."""

    def extend_match(pos: int, diag: int) -> int:
        end, step = min(len(text), len(other) - diag), 1
        while step and pos < end:
            stop = min(pos + step, end)
            is_match = text[pos:stop] == other[pos + diag : stop + diag]
            pos, step = (stop, step * 2) if is_match else (pos, step // 2)
        return min(pos, end)

    target_diag, furthest = len(other) - len(text), {0: extend_match(0, 0)}
    if abs(target_diag) > max_edits:
        return False
    prefix_len = furthest[0]
    for edits in range(1, min(max_edits, _DIAGONAL_EDITS) + 1):
        if furthest.get(target_diag) == len(text):
            break
        furthest = {
            diag: extend_match(
                max(
                    furthest.get(diag, -2) + 1,
                    furthest.get(diag + 1, -2) + 1,
                    furthest.get(diag - 1, -1),
                ),
                diag,
            )
            for diag in range(max(-edits, -len(text)), min(edits, len(other)) + 1)
        }
    return furthest.get(target_diag) == len(text) or (
        max_edits > _DIAGONAL_EDITS
        and _within_banded_distance(text[prefix_len:], other[prefix_len:], max_edits)
    )


def _within_banded_distance(text: str, other: str, max_edits: int) -> bool:
    """Bit-vector ``within_edit_distance`` (Myers, 1999), for texts whose lengths differ by at most ``max_edits``.

    Only rows ``low`` to ``high`` around the diagonal are stored for each column of the distance matrix, encoded as
    ``top_dist`` and the bitmasks ``pos_deltas`` and ``neg_deltas``. Distances never decrease along the diagonal that
    ends in the result, which allows an early exit for dissimilar texts.
    """
    shorter, longer = sorted((text, other), key=len)
    char_masks, pos_deltas, neg_deltas, top_dist, low, high = {}, 0, 0, 0, 0, 0

    def distance_at(row: int) -> int:
        above_mask = (1 << row - low) - 1
        return (
            top_dist
            + (pos_deltas & above_mask).bit_count()
            - (neg_deltas & above_mask).bit_count()
        )

    for start in range(0, len(shorter), max_edits):
        stop, shift = (
            min(start + max_edits, len(shorter)),
            max(start - max_edits, 0) - low,
        )
        top_dist, low, pos_deltas, neg_deltas = (
            distance_at(low + shift),
            low + shift,
            pos_deltas >> shift,
            neg_deltas >> shift,
        )
        char_masks = {
            char: shifted
            for char, mask in char_masks.items()
            if (shifted := mask >> shift)
        }
        for char in longer[high : stop + max_edits]:
            bit = 1 << high - low
            char_masks[char], pos_deltas, high = (
                char_masks.get(char, 0) | bit,
                pos_deltas | bit,
                high + 1,
            )
        band_mask = (1 << high - low) - 1
        for char in shorter[start:stop]:
            match_mask = char_masks.get(char, 0)
            diag_zero = (
                (((match_mask & pos_deltas) + pos_deltas) ^ pos_deltas)
                | match_mask
                | neg_deltas
            )
            horiz_pos = (neg_deltas | ((diag_zero | pos_deltas) ^ band_mask)) << 1 | 1
            pos_deltas, neg_deltas = (
                (pos_deltas & diag_zero) << 1 | ((diag_zero | horiz_pos) ^ band_mask)
            ) & band_mask, horiz_pos & diag_zero & band_mask
        top_dist += stop - start
        if distance_at(stop + len(longer) - len(shorter)) > max_edits:
            return False
    return True


@dataclass(frozen=True)
class EditJoin:
    """Groups documents (``doc_id``, ``text``) into connected components of near duplicates.

    Two texts are near duplicates if they differ by at most one insertion, deletion or substitution per
    ``characters_per_edit`` characters of the longer text, capped at ``max_edits`` if set. Near duplicates get an edge
    if they share a band. Banding misses some pairs, mostly those with many edits; more walks improve recall.

    Exact duplicates collapse into one node. Each text is first compared with one hub per bucket, which resolves large
    clusters of near duplicates in linear time. Only texts outside the hub's component are then compared with the rest
    of their bucket, in tiles of ``tile_size``. Each task compares two tiles and emits only edges that merge components.
    """

    embedding: EditEmbedding = EditEmbedding(walks=16, bands_per_walk=4)
    max_edits: int | None = None
    characters_per_edit: int = 20
    tile_size: int = 256

    def allowed_edits(self, length: int) -> int:
        edits = length // self.characters_per_edit
        return edits if self.max_edits is None else min(edits, self.max_edits)

    def are_near(self, text: str, other: str) -> bool:
        return within_edit_distance(
            text, other, self.allowed_edits(max(len(text), len(other)))
        )

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return a struct with the ``fingerprints`` of all texts and a ``linked`` flag for each of ``others``.

        Texts in the same row are compared directly, without banding, so every near-duplicate pair is linked.
        """

        def compare_batch(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
            bands = self.embedding.bands_of_columns(texts, *other_columns).swapaxes(
                0, 1
            )
            rows = (
                [value.as_py() for value in row] for row in zip(texts, *other_columns)
            )
            linked = [
                [self.are_near(first, other) for other in rest] for first, *rest in rows
            ]
            return pa.StructArray.from_arrays(
                [bands.tolist(), linked], ["fingerprints", "linked"]
            )

        return_type = "fingerprints array<array<bigint>>, linked array<boolean>"
        return make_arrow_udf(compare_batch, return_type)(
            *map(plain_text, (text, *others))
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the minimum id in its group.

        Null texts are treated as empty, duplicate rows are preserved, and other columns are ignored. ``class_id`` is
        null only if every id in the group is null. Texts are never truncated, and empty input gives empty output.
        """
        texts = docs.select(
            document_key("text").alias("key"), plain_text().alias("text")
        ).withColumn("node", md5("text"))
        members = materialize(
            texts.select("key", "node", self.embedding.fingerprint().alias("bands"))
        )
        shared_bands = self._shared_bands(members)
        candidate_nodes = prefilter_by_keys(
            members.drop("key"), shared_bands, ["node"]
        ).dropDuplicates(["node"])
        candidate_nodes = candidate_nodes.join(
            shared_bands.select("node").distinct(), "node", "left_semi"
        )
        candidate_texts = prefilter_by_keys(
            texts.drop("key"), shared_bands, ["node"]
        ).dropDuplicates(["node"])
        candidates = materialize(candidate_texts.join(candidate_nodes, "node"))
        hub_edges = materialize(self._hub_links(shared_bands, candidates))
        edges = hub_edges.unionByName(
            self._stray_links(shared_bands, hub_edges, candidates)
        )
        grouped = with_component_ids(
            members.drop("bands"), distinct_nodes(members), edges
        )
        return grouped.select("key.doc_id", col("leader.doc_id").alias("class_id"))

    def _shared_bands(self, members: DataFrame) -> DataFrame:
        """Return one row for each band that a distinct text shares with another, along with the bucket's ``hub``.

        Nearly all bands are unique to one text. Those are shuffled only once, and only as a hash.
        """

        def explode_bands(nodes: DataFrame) -> DataFrame:
            return nodes.select(
                "node", posexplode("bands").alias(*_BUCKET_KEYS)
            ).withColumn("hash", xxhash64(*_BUCKET_KEYS))

        shared_hashes = (
            explode_bands(members.dropDuplicates(["node"]))
            .groupBy("hash")
            .count()
            .filter(col("count") > 1)
        )
        bands = materialize(
            prefilter_by_keys(explode_bands(members), shared_hashes, ["hash"])
            .drop("hash")
            .distinct()
        )
        buckets = bands.groupBy(*_BUCKET_KEYS).agg(
            F.min("node").alias("hub"), count("*").alias("count")
        )
        buckets = materialize(buckets.filter(col("count") > 1))
        return materialize(
            join_lookup(bands, buckets.drop("count"), _BUCKET_KEYS, counts=buckets)
        )

    def _hub_links(self, shared_bands: DataFrame, candidates: DataFrame) -> DataFrame:
        def verify_pairs(texts: pa.Array, others: pa.Array) -> pa.Array:
            return pa.array(
                [self.are_near(a.as_py(), b.as_py()) for a, b in zip(texts, others)]
            )

        texts = candidates.select("node", "text")
        pairs = (
            shared_bands.filter(col("node") != col("hub"))
            .select("node", "hub")
            .distinct()
        )
        hub_counts = pairs.groupBy("hub").count()
        hubs = prefilter_by_keys(texts.toDF("hub", "hub_text"), shared_bands, ["hub"])
        text_pairs = join_lookup(
            pairs.join(texts, "node"), hubs, ["hub"], counts=hub_counts
        )
        return (
            text_pairs.filter(
                make_arrow_udf(verify_pairs, "boolean")("text", "hub_text")
            )
            .select("node", "hub")
            .toDF("a", "b")
        )

    def _stray_links(
        self, shared_bands: DataFrame, hub_edges: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Find edges for unmatched nodes, those outside their hub's component.

        They fill a bucket's first tiles, which are compared with every tile. Pairs of matched tiles can be skipped.
        """
        components = materialize(connected_components(hub_edges))
        members = shared_bands.filter(col("node") != col("hub")).join(
            components, "node", "left"
        )
        members = join_lookup(
            members, components.toDF("hub", "hub_component"), ["hub"], "left"
        )
        group = coalesce("component", "node")
        is_unmatched = group != coalesce("hub_component", "hub")
        members = materialize(
            members.select(
                *_BUCKET_KEYS, "node", group.alias("group"), is_unmatched.alias("stray")
            )
        )
        buckets = members.groupBy(*_BUCKET_KEYS).agg(
            ceil(count_if("stray") / self.tile_size).alias("stray_tiles"),
            ceil(count_if(~col("stray")) / self.tile_size).alias("other_tiles"),
            count("*").alias("count"),
        )
        unmatched_tiles = col("stray_tiles")
        matched_tiles = col("other_tiles")
        node_hash = xxhash64("node")
        tile = when(col("stray"), pmod(node_hash, unmatched_tiles)).otherwise(
            unmatched_tiles + pmod(node_hash, matched_tiles)
        )
        partner_tiles = sequence(
            lit(0), unmatched_tiles + when(col("stray"), matched_tiles).otherwise(0) - 1
        )
        unresolved = materialize(
            join_lookup(
                members,
                buckets.filter(unmatched_tiles > 0),
                _BUCKET_KEYS,
                counts=buckets,
            )
        )
        return (
            unresolved.join(prefilter_by_keys(candidates, unresolved, ["node"]), "node")
            .withColumns({"tile": tile, "partner": explode(partner_tiles)})
            .groupBy(
                *_BUCKET_KEYS, least("tile", "partner"), greatest("tile", "partner")
            )
            .applyInArrow(lambda tiles: self._link_tiles(tiles), "a string, b string")
        )

    def _link_tiles(self, tiles: pa.Table) -> pa.Table:
        """Return the edges between two tiles, or within one. Each pair is compared only in its first shared band."""
        nodes = tiles["node"].to_pylist()
        texts = tiles["text"].to_pylist()
        tile_ids = tiles["tile"].to_numpy()
        earlier_bands = np.array(tiles["bands"].to_pylist())[
            :, : tiles["band"][0].as_py()
        ]
        groups = np.unique_inverse(tiles["group"].to_numpy()).inverse_indices
        ngram_counts = {
            size: np.array([_ngram_counts(text, size) for text in texts])
            for size in _NGRAM_BINS
        }
        edit_limits = np.array([self.allowed_edits(len(text)) for text in texts])
        edges = []
        for i in range(1, len(texts)):
            candidates = np.flatnonzero(
                (groups[:i] != groups[i])
                & ((tile_ids[:i] != tile_ids[i]) | (np.ptp(tile_ids) == 0))
            )
            candidates = candidates[
                (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
            ]
            for size, counts in ngram_counts.items():
                # Count filter: one edit removes at most `size` n-grams and adds at most as many.
                count_diff = counts[candidates] - counts[i]
                max_edits = np.maximum(edit_limits[candidates], edit_limits[i])
                candidates = candidates[
                    abs(count_diff).sum(axis=1) + abs(count_diff.sum(axis=1))
                    <= 2 * size * max_edits
                ]
            for j in candidates:
                if groups[j] != groups[i] and self.are_near(texts[i], texts[j]):
                    groups[groups == groups[j]] = groups[i]
                    edges.append({"a": nodes[i], "b": nodes[j]})
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.string(), "b": pa.string()})
        )


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts within one edit per twenty characters."""
    return EditJoin().groups(read_corpus(spark, data_dir))


def _ngram_counts(text: str, size: int) -> np.ndarray:
    codes = to_code_points(text).astype(np.int64)
    ngrams = sum(
        codes[offset : len(codes) - size + 1 + offset] << 21 * offset
        for offset in range(size)
    )
    num_bins = _NGRAM_BINS[size]
    return np.bincount(
        (splitmix64(ngrams) % np.uint64(num_bins)).astype(np.int64), minlength=num_bins
    ).astype(np.int32)
