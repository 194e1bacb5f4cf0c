"""Test SimHash fingerprints against a per-bit majority vote, and groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    label_components,
    min_ids_by_label,
    reference_tokenize,
    prose,
    read_stored_rows,
)
from tests.tables import rows_of
from tillroll.llm.simhash import SimHash, simhash_groups


def reference_fingerprint(text: str | None) -> int:
    words = reference_tokenize(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def near_pairs(fingerprints: set[int], max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in docs]
    fingerprints = [reference_fingerprint(row[1]) for row in docs]
    groups = label_components(fingerprints, near_pairs(set(fingerprints), 2))
    return sorted(
        zip(
            ids,
            map("{:016x}".format, fingerprints),
            min_ids_by_label(ids, [groups[fp] for fp in fingerprints]),
        ),
        key=repr,
    )


def generate_near_duplicates(count: int) -> list[tuple]:
    """Generate a cluster of single-word edits to one text and a chain of cumulative single-word edits to another."""
    cluster_words = prose(1, 400).split()
    chain_words = prose(2, 400).split()
    texts = [
        [*cluster_words[: 3 * i], "changed", *cluster_words[3 * i + 1 :]]
        for i in range(count)
    ]
    texts += [
        [f"new{position}" for position in range(i)] + chain_words[i:]
        for i in range(count)
    ]
    return [(1000 - i, " ".join(words)) for i, words in enumerate(texts)]


def test_sample_corpus_groups_match_brute_force(spark, small_tables):
    assert sorted(
        rows_of(simhash_groups(spark, small_tables)), key=repr
    ) == brute_force_groups(read_stored_rows(small_tables))


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    docs = create_df(spark, [(1, " One\tÉ  ")])
    assert docs.select(SimHash().fingerprint() == xxhash64(lit("one É"))).first()[0]


def test_groups_near_duplicate_clusters_and_chains_with_broadcast_disabled(
    spark, no_shortcuts
):
    docs = generate_near_duplicates(60)
    expected = brute_force_groups(docs)
    assert (
        sorted(
            rows_of(SimHash(bucket_limit=4).groups(create_df(spark, docs))), key=repr
        )
        == expected
    )
    assert (
        len({group for _, _, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 3
    )


@pytest.mark.parametrize(
    "distance, segments, bucket_limit",
    [(0, 2, 4), (1, 2, 4), (2, 2, 4), (2, 2, 999), (3, 4, 9)],
)
def test_edges_are_valid_and_connect_all_pairs_within_hamming_distance(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < 250:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_fingerprints = {fp - 2**64 * (fp >= 2**63) for fp in fingerprints}
    simhash = SimHash(
        max_distance=distance, segments=segments, bucket_limit=bucket_limit
    )
    edges = rows_of(
        simhash.links(
            spark.createDataFrame([(fp,) for fp in signed_fingerprints], "node bigint")
        )
    )
    expected = near_pairs(signed_fingerprints, distance)
    groups = label_components(signed_fingerprints, edges)
    assert set(edges) <= expected
    assert all(groups[a] == groups[b] for a, b in expected)


def test_groups_edge_case_rows_and_deduplicates_to_one_row_per_group(odd_docs):
    expected = brute_force_groups(EDGE_CASE_DOCUMENTS)
    assert sorted(rows_of(SimHash().groups(odd_docs)), key=repr) == expected
    deduplicated_df = SimHash().deduplicate(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    rows = rows_of(deduplicated_df)
    assert set(rows) <= set(rows_of(odd_docs))
    assert Counter(
        (row[0], f"{reference_fingerprint(row[1]):016x}") for row in rows
    ) == {(group, fingerprint): 1 for _, fingerprint, group in expected}


def test_empty_table_has_no_groups(no_docs):
    assert SimHash().groups(no_docs).collect() == []
