"""Test the edit embedding against a reference random walk, and its grouping against an all-pairs comparison."""

import random
from itertools import combinations
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, count_if, lit, nullif

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    label_components,
    min_ids_by_label,
    prose,
)
from tests.tables import rows_of, shuffle_write_bytes
from tillroll.llm.edit_fingerprints import EditEmbedding, as_hex, fingerprint_similarity
from tillroll.llm.edit_join import EditJoin, within_edit_distance
from tillroll.operators.lookup import prefilter_by_keys
from tillroll.session import materialize

EMBEDDING = EditEmbedding()


def levenshtein(text: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, char in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    return row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "x"), (1, "y")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def reference_walk_output(text: str, stay_table: np.ndarray) -> list[str]:
    output, pos = [], 0
    while pos < len(text):
        char_stays = stay_table[ord(text[pos]) % len(stay_table)]
        should_advance = char_stays[len(output) % len(char_stays)] == 1
        output.append(text[pos])
        pos += should_advance
    return output


def share_bands(text: str, other: str) -> bool:
    return np.equal(*EMBEDDING.bands(pa.array([text, other]))).any()


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.text("ab🙂", max_size=12), st.text("ab🙂", max_size=12), st.integers(0, 8))
def test_within_edit_distance_matches_levenshtein(text, other, limit):
    assert within_edit_distance(text, other, limit) == (
        levenshtein(text, other) <= limit
    )


def test_edit_threshold_scales_with_text_length():
    assert not EditJoin().are_near("Yes.", "No.")
    assert [
        EditJoin().are_near("a" * 40, "a" * 38 + "b" * added) for added in (2, 3)
    ] == [True, False]
    assert [
        EditJoin().are_near("a" * 900, "a" * (900 - deleted)) for deleted in (45, 46)
    ] == [True, False]
    assert [
        EditJoin(max_edits=10).are_near("a" * 900, "a" * (900 - deleted))
        for deleted in (10, 11)
    ] == [True, False]


def test_within_edit_distance_is_exact_for_large_distances():
    rng = random.Random(0)
    for seed in range(100):
        text = prose(seed, 30)
        other = apply_random_edits(text, rng.randrange(7, 40), rng)
        distance = levenshtein(text, other)
        assert [
            within_edit_distance(text, other, limit)
            for limit in (distance - 1, distance)
        ] == [False, True]


def test_long_texts_with_many_edits_are_grouped_and_linked_in_tiles(spark):
    rng, join = random.Random(0), EditJoin()
    texts = [prose(seed, 900) for seed in range(10)]
    texts += [apply_random_edits(text, 30, rng) for text in texts]
    assert rows_of(join.groups(create_df(spark, enumerate(texts)))) == [
        (doc_id, doc_id % 10) for doc_id in range(20)
    ]
    pair = [
        {"node": text, "group": text, "text": text, "tile": 0, "band": 0, "bands": [0]}
        for text in texts[::10]
    ]
    assert len(join._link_tiles(pa.Table.from_pylist(pair))) == 1


def test_fingerprint_similarity_estimates_hamming_similarity_of_walks(spark):
    embedding = EditEmbedding(walks=1, bands_per_walk=256)
    rng = random.Random(0)
    text = prose(1, 2000, "bb")
    variants = [
        text,
        apply_random_edits(text, 3, rng),
        apply_random_edits(text, 40, rng),
        text[: len(text) // 2],
        text[:-3000] + prose(2),
        "",
    ]
    pairs = spark.createDataFrame(
        [(text, other) for other in variants], "text string, other string"
    )
    comparison_df = pairs.select(
        EditJoin(embedding).compare("text", "other").alias("result")
    ).select("result.*")
    fingerprints = col("fingerprints")
    actual, linked = zip(
        *comparison_df.select(
            fingerprint_similarity(fingerprints[0], fingerprints[1]), col("linked")[0]
        ).collect()
    )
    walks = [reference_walk_output(other, embedding._stays[0]) for other in variants]
    expected = [
        sum(a == b for a, b in zip(walks[0], walk)) / max(len(walks[0]), len(walk))
        for walk in walks
    ]
    assert actual == pytest.approx(expected, abs=0.04)
    assert actual[0] == 1
    assert linked == (True, True, True, False, False, False)


def test_fingerprint_is_independent_of_batching():
    texts = [
        prose(size, size, lang)
        for size in (0, 1, 2, 9, 70, 71, 400, 900, 3000)
        for lang in ("aa", "bb")
    ]
    unbatched = [EMBEDDING.bands(pa.array([text]))[0].tolist() for text in texts]
    assert EMBEDDING.bands(pa.array(texts)).tolist() == unbatched


def test_bands_reach_90_percent_recall_without_false_positives():
    rng = random.Random(0)
    texts = [prose(seed, rng.choice([150, 300, 600])) for seed in range(300)]
    assert (
        np.mean(
            [
                share_bands(text, apply_random_edits(text, rng.randint(1, 10), rng))
                for text in texts
            ]
        )
        >= 0.9
    )
    assert not any(map(share_bands, texts, texts[1:]))


def test_groups_include_all_verified_candidates_in_skewed_bucket(spark):
    rng = random.Random(1)
    texts = [prose(1, 200), prose(2, 200)]
    while len(texts) < 70:
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(6), rng))
    fingerprints = EMBEDDING.bands(pa.array(texts))
    ids = list(range(len(texts)))
    candidates = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] == fingerprints[b]).any()
    ]
    edges = [
        (a, b) for a, b in candidates if within_edit_distance(texts[a], texts[b], 3)
    ]
    expected = min_ids_by_label(ids, list(label_components(ids, edges).values()))
    actual = EditJoin(max_edits=3, tile_size=4).groups(
        create_df(spark, enumerate(texts))
    )
    assert rows_of(actual) == list(zip(ids, expected))
    assert 5 < len(set(expected)) < 40


def test_texts_that_share_no_band_are_not_shuffled(spark, no_shortcuts):
    rng = random.Random(0)
    # Use synthetic texts of random letters so shuffle compression cannot shrink them.
    texts = ["".join(rng.choices(ascii_letters, k=6000)) for _ in range(300)]
    docs = materialize(
        create_df(spark, enumerate([*texts, apply_random_edits(texts[0], 2, rng)]))
    )
    bytes_before = shuffle_write_bytes(spark)
    assert rows_of(EditJoin().groups(docs)) == [
        (doc_id, doc_id % 300) for doc_id in range(301)
    ]
    assert 0 < shuffle_write_bytes(spark) - bytes_before < sum(map(len, texts)) / 2


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).select(nullif("id", lit(0)).alias("key"))
    is_match = coalesce(col("key") % 4 == 0, lit(True))
    filtered_df = prefilter_by_keys(df.union(df), df.filter(is_match), ["key"])
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 100_000 and false_positives < 1000


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(odd_docs):
    fingerprints_df = odd_docs.select(
        "text", EditEmbedding().fingerprint().alias("bands")
    )
    actual = {
        (text or "", digest)
        for text, digest in fingerprints_df.select(
            "text", as_hex(col("bands"))
        ).collect()
    }
    assert (
        len(actual)
        == len({row[1] or "" for row in EDGE_CASE_DOCUMENTS})
        == len({digest for _, digest in actual})
    )
    assert ("", "0" * 384) in actual


def test_edge_case_rows_are_grouped_with_their_duplicates(odd_docs, no_docs):
    ids = [row[0] for row in EDGE_CASE_DOCUMENTS]
    texts = [row[1] or "" for row in EDGE_CASE_DOCUMENTS]
    expected = zip(ids, min_ids_by_label(ids, [texts.index(text) for text in texts]))
    assert sorted(rows_of(EditJoin().groups(odd_docs)), key=repr) == sorted(
        expected, key=repr
    )
    assert EditJoin().groups(no_docs).collect() == []
