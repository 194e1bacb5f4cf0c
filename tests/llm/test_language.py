"""Test language identification against reference vectors and on held-out documents."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    fold_of,
    create_df,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.tables import rows_of
from tillroll.llm.language import (
    LanguageProfiles,
    document_languages,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def profiles(odd_docs):
    return LanguageProfiles.fit(odd_docs)


def reference_profile(texts: list[str], dimensions: int) -> np.ndarray:
    def letter_vector(letter: str) -> np.ndarray:
        random_bytes = hashlib.shake_128(ord(letter).to_bytes(4)).digest(
            dimensions // 8
        )
        return 1 - 2 * np.unpackbits(np.frombuffer(random_bytes, np.uint8)).astype(int)

    words = [
        f"\0{word}\0"
        for text in texts
        for word in regex.findall(r"\p{L}+", text.lower())
    ]
    trigrams = Counter(
        word[start : start + 3] for word in words for start in range(len(word) - 2)
    )
    profile = sum(
        round(4 * count**0.5)
        * np.prod(
            [np.roll(letter_vector(trigram[pos]), 8 * pos) for pos in range(3)], axis=0
        )
        for trigram, count in trigrams.items()
    )
    return profile / np.linalg.norm(profile)


def test_scores_match_cosine_similarity_of_reference_profiles(spark):
    rows = [
        (doc_id, prose(doc_id, 15, lang).title(), lang)
        for doc_id, lang in enumerate(["aa", "bb", "aa", "bb"])
    ]
    docs = create_df(spark, rows)
    predictions = identify_languages(
        docs, LanguageProfiles.fit(docs, dimensions=256)
    ).collect()
    for row in predictions:
        prototype = reference_profile(
            [text for _, text, lang in rows if lang == row.lang], 256
        )
        assert (row.lang_pred, row.score) == (
            row.lang,
            pytest.approx(reference_profile([row.text], 256) @ prototype),
        )


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_stored_rows(medium_tables)}
    predictions = document_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: fold_of(doc_id, 4) == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )


def test_held_out_documents_do_not_leak_into_training(spark, small_tables, tmp_path):
    rows = [
        (i, text, "xx" if fold_of(i, 4) == 2 else lang, "other")
        for i, text, lang, _ in read_stored_rows(small_tables)
    ]
    modified_dir = write_corpus(tmp_path, documents=rows[::-1])
    assert rows_of(document_languages(spark, modified_dir)) == rows_of(
        document_languages(spark, small_tables)
    )


def test_prediction_uses_full_text(spark, profiles):
    docs = create_df(spark, [(1, f"{prose(1, 3000, 'aa')} {prose(2, 30_000, 'bb')}")])
    assert identify_languages(docs, profiles).first().lang_pred == "bb"


def test_scores_all_edge_case_rows_and_only_texts_without_letters_are_undetermined(
    odd_docs, profiles
):
    predictions = identify_languages(odd_docs, profiles).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("aa", "bb") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter
        assert row["a.b"] == "own a.b"


def test_filter_keeps_rows_in_requested_languages_unchanged(odd_docs, profiles):
    assert rows_of(filter_by_language(odd_docs, profiles, ["bb"])) == rows_of(
        odd_docs.filter("lang = 'bb' and doc_id < 10")
    )
    assert filter_by_language(odd_docs, profiles, min_score=1.01).isEmpty()


def test_filter_drops_unseen_scripts_and_keeps_single_known_words(spark, profiles):
    def generate_cjk_text(seed: int) -> str:
        return prose(seed).translate(
            {ord("a") + offset: 0x4E00 + 26 * seed + offset for offset in range(26)}
        )

    words = [*SYLLABLES["aa"], *SYLLABLES["bb"]]
    docs = create_df(spark, enumerate([*words, *map(generate_cjk_text, range(200))]))
    assert rows_of(filter_by_language(docs, profiles).select("doc_id", "text")) == list(
        enumerate(words)
    )


def test_empty_training_set_yields_undetermined_language(odd_docs, no_docs):
    empty_profiles = LanguageProfiles.fit(no_docs)
    assert identify_languages(no_docs, empty_profiles).collect() == []
    assert rows_of(
        identify_languages(odd_docs, empty_profiles)
        .select("lang_pred", "score")
        .distinct()
    ) == [("und", 0.0)]
    rows_with_letters = [
        row for row in EDGE_CASE_DOCUMENTS if any(map(str.isalpha, row[1] or ""))
    ]
    assert filter_by_language(odd_docs, empty_profiles).count() == len(
        rows_with_letters
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = create_df(spark, [(1, "same", "z"), (2, "same", "y")])
    assert {
        row.lang_pred
        for row in identify_languages(docs, LanguageProfiles.fit(docs)).collect()
    } == {"y"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageProfiles.fit(docs, max_languages=1)
