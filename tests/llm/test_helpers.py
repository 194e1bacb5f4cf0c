"""Test tokenization, block slicing and aggregation helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import create_df, reference_tokenize
from tests.tables import rows_of
from tillroll.llm.corpus import sample_labelled_documents
from tillroll.llm.subwords import TokenizedBlock
from tillroll.llm.tasks import iter_block_slices, map_texts, sum_partition_arrays
from tillroll.llm.tokens import Tokens

TEXTS = st.lists(
    st.text("abéЖ中7'.!🙂 \n\t\x0b\x1c\u00a0\u0301", max_size=30),
    min_size=1,
    max_size=5,
)
fast_settings = settings(deadline=None, database=None, derandomize=True)


@fast_settings
@given(TEXTS)
def test_tokenizes_words_and_repeated_symbols_with_one_hash_per_distinct_token(texts):
    word_pattern = r"[\p{L}\p{N}\p{M}]+"
    pattern = regex.compile(
        rf"{word_pattern}(?:'{word_pattern})*|([\p{{P}}\p{{S}}])\1*|\n"
    )
    tokens = Tokens(pa.array(texts), lower=False, signs=True)
    for i, text in enumerate(texts):
        assert tokens.words_of(i) == [
            match[0] for match in pattern.finditer(text + "\n")
        ]
    token_strings = tokens.spellings.to_pylist()
    assert (
        len(set(token_strings))
        == len(set(tokens.hashes))
        == len(set(zip(token_strings, tokens.hashes)))
    )


@fast_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    block = TokenizedBlock(pa.array([text.upper() for text in texts]))
    actual = block.distinct.take(block.indices).to_pylist()
    for text, start, end in zip(texts, block.bounds, block.bounds[1:]):
        assert actual[start:end] == reference_tokenize(text.upper())


def test_blocks_cover_all_values_and_isolate_oversized_values():
    values = pa.array(["a" * size for size in (4000, 4000, 50_000, 0, 0, 0, 0, 0)])
    assert [(block.start, block.stop) for block in iter_block_slices(values, 9000)] == [
        (0, 2),
        (2, 3),
        (3, 7),
        (7, 8),
    ]


def test_sums_across_partitions_are_exact(spark):
    def count_remainders(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids % 70) << 50

    assert (
        sum_partition_arrays(
            spark.range(700, numPartitions=3), count_remainders, (7, 10)
        )
        == 10 << 50
    ).all()


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).selectExpr("cast(x'61ff62' as string) as text")
    decoded = map_texts(lambda texts: pa.array(texts.to_pylist()), "text", "string")
    assert invalid_df.select(decoded).first()[0] == "a�b"


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs = create_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)])
    labels = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(3000)], "labels"
    )
    assert [
        sample_labelled_documents(docs, labels, "quality", limit).count()
        for limit in (20, 40)
    ] == [20, 30]


def test_labelled_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, "a"), (3, None), (4, "c"), (None, "d"), (5, "e")],
    )
    labels = create_df(
        spark, [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (6, 1)], "labels"
    )
    assert rows_of(sample_labelled_documents(docs, labels, "quality", 100)) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_labelled_documents(docs, labels, "quality", 1).count() <= 1
