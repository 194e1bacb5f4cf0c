"""Toxicity scoring based on the clauses matched by the abuse grammar.

A clause's weight is the sum of its match weights, so the same word scores high in "you are an idiot" and low in "you
are no idiot" or "she called him an idiot". A logistic model converts a text's total clause weight and its length
into a probability. A threat is toxic regardless of text length.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillroll.llm.abuse_grammar import (
    CLAUSE_ENDS,
    THREATENED,
    VOCABULARY,
    Grammar,
    Symbol,
)
from tillroll.llm.corpus import (
    in_fold,
    sample_labelled_documents,
    read_corpus,
    with_struct_fields,
)
from tillroll.llm.insults import InsultLexicon
from tillroll.llm.learning import sigmoid
from tillroll.llm.near_copies import with_near_duplicate_groups
from tillroll.llm.tasks import map_texts
from tillroll.llm.tokens import SIGN, Tokens
from tillroll.session import materialize

THRESHOLD = 0.7

# Minimum score for a text with a threat that is neither negated nor in reported speech.
THREAT_SCORE = 0.9

# Priors for the intercept and the match weight and density coefficients. With these, a sentence with one targeted
# insult is toxic and one with an untargeted insult is not. The fit stays near them when labels are uninformative.
_PRIOR_COEFFICIENTS = (-3.0, 2.0, 3.0)
_PRIOR_STRENGTH = 0.1
_FIT_ITERATIONS = 500

# Density is the match weight per passage of this many tokens.
_PASSAGE_TOKENS = 100

_TOKEN_TO_SYMBOL = {
    token: symbol for symbol, tokens in VOCABULARY.items() for token in tokens.split()
}
_TOKEN_TO_SYMBOL["\n"] = Symbol.LINE_END

_CLAUSE_SCHEMA = "struct<start: bigint, end: bigint, weight: double>"
_RESULT_SCHEMA = (
    f"weight double, tokens bigint, score double, clauses array<{_CLAUSE_SCHEMA}>"
)


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores texts for toxicity. Works out of the box with the default insult lexicon, or after ``fit``."""

    lexicon: InsultLexicon = field(default_factory=InsultLexicon)
    curve: tuple[float, float, float] = _PRIOR_COEFFICIENTS
    grammar: Grammar = field(default_factory=Grammar)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityScorer":
        """Extend the insult lexicon and fit the coefficients on at most ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored. The defaults are kept
        unless both classes are present. Near-duplicates with the same label are weighted as a single document.
        """
        examples = with_near_duplicate_groups(
            materialize(sample_labelled_documents(docs, labels, "toxic", max_examples))
        )
        scorer = cls(InsultLexicon.from_groups(examples))
        stats = (
            with_struct_fields(examples, scorer.examine(), "weight", "tokens")
            .drop("text", "group")
            .toArrow()
        )
        stats = stats.sort_by([(name, "ascending") for name in stats.column_names])
        y_true, weights, tokens, copies = (
            stats[name].to_numpy() for name in ("label", "weight", "tokens", "copies")
        )
        if y_true.all() or not y_true.any():
            return scorer
        return replace(
            scorer,
            curve=_fit_coefficients(
                _build_features(weights, tokens), y_true, 1 / copies
            ),
        )

    def examine(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's ``score``, matched ``clauses``, total ``weight`` and count of ``tokens``.

        Each clause has a ``weight`` and zero-based ``start`` and ``end`` code point offsets. Null is treated as empty.
        """
        return map_texts(self._examine_block, text, _RESULT_SCHEMA)

    def _examine_block(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts, signs=True)
        symbols, token_weights = self._symbols(tokens)
        # Every text ends with a newline, so clauses and grammar state never carry over into the next text.
        ends = np.flatnonzero(np.isin(symbols, CLAUSE_ENDS))
        starts = np.concatenate([[0], ends[:-1] + 1])
        match_weights = self.grammar.match_weights(symbols) * token_weights
        clause_weights = np.add.reduceat(match_weights, starts)
        is_matched = clause_weights > 0
        starts = starts[is_matched]
        ends = ends[is_matched]
        clause_weights = clause_weights[is_matched]
        text_indices = tokens.owners[starts]
        text_offsets = tokens.characters.text_starts[text_indices]
        spans = [
            tokens.starts[starts] - text_offsets,
            tokens.ends[ends - 1] - text_offsets,
            clause_weights,
        ]
        bounds = np.searchsorted(starts, tokens.bounds).astype(np.int32)
        clauses = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(spans, ["start", "end", "weight"])
        )
        weights = np.bincount(text_indices, clause_weights, len(texts)).astype(float)
        lengths = tokens.counts - 1
        scores = sigmoid((_build_features(weights, lengths) * self.curve).sum(axis=1))
        np.maximum.at(scores, tokens.owners[match_weights >= THREATENED], THREAT_SCORE)
        return pa.StructArray.from_arrays(
            [weights, lengths, scores, clauses],
            ["weight", "tokens", "score", "clauses"],
        )

    def _symbols(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's grammar symbol and weight: the lexicon weight for insults, otherwise 1."""
        encoded = tokens.spellings.dictionary_encode()
        distinct = encoded.dictionary
        indices = encoded.indices.to_numpy()
        vocab_indices = (
            pc.index_in(distinct, pa.array(_TOKEN_TO_SYMBOL))
            .fill_null(len(_TOKEN_TO_SYMBOL))
            .to_numpy()
        )
        symbols = np.array([*_TOKEN_TO_SYMBOL.values(), Symbol.WORD], np.uint8)[
            vocab_indices
        ][indices]
        symbols[
            (symbols == Symbol.WORD) & (tokens.characters.kinds[tokens.starts] == SIGN)
        ] = Symbol.SIGN
        weights = self.lexicon.weigh(distinct)[indices]
        is_insult = (symbols == Symbol.WORD) & (weights > 0)
        symbols[is_insult] = Symbol.INSULT
        return symbols, np.where(is_insult, weights, 1)


def score_toxicity(
    docs: DataFrame, scorer: ToxicityScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score``, ``clauses`` and ``predicted`` (1 if the score is at least ``threshold``).

    Results depend only on the text, so duplicate rows score the same and null ids pass through. A null or empty text
    gets no clauses and the minimum score. Empty input gives empty output.
    """
    scored = with_struct_fields(docs, scorer.examine(), "score", "clauses")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, training on two thirds of them and flagging the rest as ``held_out``."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(3, 1)
    scorer = ToxicityScorer.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, scorer).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("clauses").alias("matched_clauses"),
    )


def _build_features(weights: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    densities = weights / (1 + token_counts / _PASSAGE_TOKENS)
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(densities)]
    )


def _fit_coefficients(
    features: np.ndarray, y_true: np.ndarray, row_weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a class-balanced logistic regression with non-negative slopes, weighting rows by ``row_weights``.

    Uses Böhning's updates, which never overshoot, and refits without any feature whose slope is negative.
    """
    positive_rate = np.average(y_true, weights=row_weights)
    weights = row_weights * np.where(
        y_true == 1, 0.5 / positive_rate, 0.5 / (1 - positive_rate)
    )
    prior = np.array(_PRIOR_COEFFICIENTS)
    active = np.ones(len(_PRIOR_COEFFICIENTS), bool)
    while True:
        coef, inputs = prior * active, features * active
        hessian_bound = inputs.T * weights @ inputs / 4 + _PRIOR_STRENGTH * np.eye(
            len(prior)
        )
        for _ in range(_FIT_ITERATIONS):
            gradient = (
                sigmoid(inputs @ coef) - y_true
            ) * weights @ inputs + _PRIOR_STRENGTH * (coef - prior * active)
            coef -= np.linalg.solve(hessian_bound, gradient)
        if coef[1:].min() >= 0:
            return tuple(coef.tolist())
        active[1:] &= coef[1:] >= 0
