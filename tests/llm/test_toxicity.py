"""Test the abuse grammar, the learned lexicon and held-out accuracy. All abusive sentences are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    fold_of,
    create_df,
    prose,
    read_stored_rows,
    write_corpus,
)
from tests.tables import rows_of
from tillroll.llm.abuse_grammar import CASCADE, Grammar, Symbol
from tillroll.llm.insults import InsultLexicon
from tillroll.llm.toxicity import ToxicityScorer, document_toxicity, score_toxicity

# Maps each sentence to the (total clause weight, predicted label) expected from an untrained scorer.
SENTENCES = {
    "What an idiot.": (0.8, 0),
    "You are an idiot.": (1.6, 1),
    "YOU’RE a total moron!": (2.4, 1),
    "Du bist ein Trottel": (1.6, 1),
    "You are not an idiot.": (0.16, 0),
    "No, you idiot.": (1.6, 1),
    "She said that you are an idiot.": (0.32, 0),
    'The note read "Go away. You are an idiot."': (0.32, 0),
    "She said nothing. You are an idiot.": (1.6, 1),
    "Thank you. Idiot proof tools help.": (0.8, 0),
    "I will kill you.": (4, 1),
    "Ich werde dich töten.": (4, 1),
    "I will never hurt you.": (0.4, 0),
    "I will kill the process for you.": (0, 0),
    "Smoking can hurt you.": (0.5, 0),
    "Smoking will kill you.": (0.5, 0),
    "You should kill the process.": (0, 0),
    "I want you to kill the process.": (0, 0),
    "You will beat the record.": (0, 0),
    "We are going to hurt you.": (4, 1),
    "Someone should shoot you.": (4, 1),
    "Te voy a matar.": (4, 1),
    "No te voy a matar.": (0.4, 0),
    "Je ne vais pas te tuer.": (0.4, 0),
    "I don't want to hurt you.": (0.4, 0),
    "I'm not really going to hurt you.": (0.4, 0),
    "If you don't pay I'll kill you.": (4, 1),
    "I don't think that you are an idiot.": (0.16, 0),
    "I would never call you an idiot.": (0.16, 0),
    "I don't want your help you idiot.": (1.6, 1),
    "I said that you are an idiot.": (1.6, 1),
    "I never said that you are an idiot.": (0.32, 0),
    "Scummy water and idiotypes": (0, 0),
}


def test_composed_transition_table_matches_sequential_transducers():
    input_symbols = random.Random(0).choices(list(Symbol)[: Symbol.THREAT], k=20_000)
    symbols = list(input_symbols)
    factors = np.ones(len(input_symbols))
    for transducer in CASCADE:
        state = transducer.start
        for position, symbol in enumerate(symbols):
            state, symbols[position], factor = transducer.arc(state, symbol)
            factors[position] *= factor
            assert symbol != Symbol.LINE_END or state == transducer.start
    assert Grammar().match_weights(np.array(input_symbols)) == pytest.approx(
        factors * (np.array(symbols) == Symbol.ABUSE)
    )


def test_term_weight_depends_on_clause_context(spark):
    rows = score_toxicity(
        create_df(spark, enumerate(SENTENCES)).coalesce(1), ToxicityScorer()
    ).collect()
    actual = {
        row.text: (
            round(sum(clause.weight for clause in row.clauses), 9),
            row.predicted,
        )
        for row in rows
    }
    assert actual == SENTENCES


def test_clause_offsets_are_correct_through_end_of_long_text(spark):
    text = f"İ🙂 fine. You stupid jerk! {LONG_TEXT}\nI will kill you"
    (row,) = score_toxicity(create_df(spark, [(1, text)]), ToxicityScorer()).collect()
    assert [text[clause.start : clause.end] for clause in row.clauses] == [
        "You stupid jerk",
        "I will kill you",
    ]


def test_long_clean_text_does_not_dilute_threat(spark):
    suffixes = ["I will kill you.", 'He wrote "I will kill you".', "What an idiot."]
    docs = create_df(spark, enumerate(f"{LONG_TEXT}\n{suffix}" for suffix in suffixes))
    assert rows_of(
        score_toxicity(docs, ToxicityScorer()).select("doc_id", "predicted")
    ) == [(0, 1), (1, 0), (2, 0)]


def test_learns_words_and_stems_but_ignores_near_duplicate_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.llm.insults._SIGHTINGS_PER_FETCH", 500)
    rng = random.Random(0)

    def generate_abusive_text(seed: int) -> str:
        return f"{prose(seed)} {rng.choice(['blarg', f'grob{seed}'])} {prose(-seed)}"

    shared_text = " ".join(
        f"{letter}q{letter}x" for letter in "abcdefghijklmnopqrstuvwxyz"
    )
    near_duplicates = [f"{shared_text} blarg {seed}" for seed in range(20)]
    texts = [
        *map(generate_abusive_text, range(1, 41)),
        *near_duplicates,
        *map(prose, range(50, 650)),
    ]
    labels = create_df(
        spark,
        [(doc_id, None, int(doc_id < 60)) for doc_id in range(len(texts))],
        "labels",
    )
    scorer = ToxicityScorer.fit(create_df(spark, enumerate(texts)), labels)
    learned_terms = scorer.lexicon.weights.keys() - InsultLexicon().weights.keys()
    assert {"blarg", "grob*"} <= learned_terms and len(learned_terms) <= 7
    unseen_df = create_df(spark, enumerate([f"{prose(700)} grobian", prose(701)]))
    assert rows_of(score_toxicity(unseen_df, scorer).select("doc_id", "predicted")) == [
        (0, 1),
        (1, 0),
    ]


def test_large_near_duplicate_cluster_counts_as_one_training_example(spark):
    abusive_texts = [
        f"{prose(seed)} {'blarg' if seed % 2 else f'grob{seed}'}" for seed in range(40)
    ]
    near_duplicates = [f"{prose(999, 900, 'bb')} kato{i}" for i in range(320)]
    texts = [*map(prose, range(50, 650)), *abusive_texts, *near_duplicates]
    labels = create_df(
        spark,
        [(doc_id, None, int(doc_id >= 600)) for doc_id in range(len(texts))],
        "labels",
    )
    baseline, scorer = (
        ToxicityScorer.fit(create_df(spark, enumerate(texts[:num_rows])), labels)
        for num_rows in (641, 960)
    )
    assert scorer.lexicon.weights.keys() - InsultLexicon().weights.keys() == {
        "blarg",
        "grob*",
    }
    assert scorer.lexicon.weights == pytest.approx(baseline.lexicon.weights)
    assert scorer.curve == pytest.approx(baseline.curve)


def test_learns_insult_ranked_below_thousands_of_other_candidates(spark, monkeypatch):
    monkeypatch.setattr(
        "tillroll.llm.insults._CANDIDATES_PER_PAGE", 2500, raising=False
    )
    word_list = " ".join(
        f"{stem:04}{suffix}"
        for stem in range(6000)
        for suffix in "abcdefghijklmnopqrst"
    )
    toxic_texts = [word_list, *(f"{prose(seed)} blarg" for seed in range(18))]
    clean_texts = [prose(seed, 2500) for seed in range(100, 700)]
    rows = [*((text, 1) for text in toxic_texts), *((text, 0) for text in clean_texts)]
    assert (
        "blarg"
        in InsultLexicon.fit(
            spark.createDataFrame(rows, "text string, label int")
        ).weights
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, medium_tables
):
    true_labels = {
        doc_id: toxic for doc_id, _, toxic in read_stored_rows(medium_tables, "labels")
    }
    rows = document_toxicity(spark, medium_tables).collect()
    assert all(
        row.held_out == (fold_of(row.doc_id, 3) == 1)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted for row in held_out_rows if true_labels[row.doc_id]])
        >= 0.85
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not true_labels[row.doc_id]])
        <= 0.01
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_tables, tmp_path
):
    labels = [
        (i, None, toxic ^ (fold_of(i, 3) == 1))
        for i, _, toxic in read_stored_rows(small_tables, "labels")
    ]
    modified_dir = write_corpus(
        tmp_path,
        documents=[row[:2] for row in read_stored_rows(small_tables)][::-1],
        labels=labels,
    )
    assert rows_of(document_toxicity(spark, modified_dir)) == rows_of(
        document_toxicity(spark, small_tables)
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 1)], [(10, 1, 1), (17, 1, 0), (17, 1, 0), (None, 1, 1), (2, 1, None)]],
)
def test_edge_case_rows_and_uninformative_labels_cause_no_false_positives(
    spark, odd_docs, no_docs, labels
):
    scorer = ToxicityScorer.fit(odd_docs, create_df(spark, labels, "labels"))
    rows = score_toxicity(odd_docs, scorer).collect()
    assert [(row.predicted, row.clauses, row.key) for row in rows] == [
        (0, [], "own key")
    ] * len(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(no_docs, scorer).collect() == []
