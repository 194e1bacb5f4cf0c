"""Weighted insult lexicon, built from a seed list and terms learnt from labelled documents."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress
from math import fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    replace,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.near_copies import with_near_duplicate_groups
from tillroll.llm.tasks import map_texts
from tillroll.llm.tokens import Tokens
from tillroll.session import materialize

# Seed insults in English, German, French and Spanish, which apply even without training.
KNOWN_INSULTS = """
    asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag stupid
    arschloch dummkopf mistkerl trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil""".split()
KNOWN_WEIGHT = 0.8

# A stem ends with this wildcard and matches all longer words with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(3, 9)

# To be learnt, a term must raise the odds that a document is toxic by this ratio, at the confidence of this z-score.
_Z_SCORE = 2.0
_MIN_ODDS_RATIO = 8.0

# It must also add coverage in a minimum number of toxic documents that do not yet have this many distinct insults.
_MIN_DOCUMENTS = 2
_INSULTS_THAT_EXPLAIN = 5

# Candidate terms are collected in pages, and their occurrences in batches capped at roughly this size.
_CANDIDATES_PER_PAGE = 50_000
_SIGHTINGS_PER_FETCH = 1_000_000

# Maps (toxic group, word hash) to the fraction of the group's texts that contain the word.
_Occurrences = dict[tuple[int, int], float]


@dataclass(frozen=True)
class InsultLexicon:
    """Lower-case words and stems, each with a weight from 0 to 1."""

    weights: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS, KNOWN_WEIGHT)
    )

    @classmethod
    def fit(cls, examples: DataFrame) -> "InsultLexicon":
        """Extend the seed insults with words and stems that predict ``label`` 1 in the deduplicated texts."""
        return cls.from_groups(
            with_near_duplicate_groups(examples.select("text", "label"))
        )

    @classmethod
    def from_groups(cls, examples: DataFrame) -> "InsultLexicon":
        """Fit on the output of ``with_near_duplicate_groups``. Each group has a total sample weight of one.

        Spark counts all terms, and every term that meets the confidence threshold is evaluated. A term must explain
        toxic groups that other terms do not, so the number of toxic groups bounds the lexicon size.
        """
        words = map_texts(_distinct_words, "text", "array<string>").alias("words")
        # Use decimals so that sums do not depend on aggregation order.
        sample_weight = (1 / col("copies")).cast("decimal(8, 7)").alias("part")
        texts = materialize(examples.select("group", "label", sample_weight, words))
        weighted_count = col("part") * F.size("words")
        toxic_count, total_count = texts.agg(
            F.sum(col("label") * weighted_count), F.sum(weighted_count)
        ).first()
        if not toxic_count or toxic_count == total_count:
            return cls()
        min_odds = (
            _MIN_ODDS_RATIO * float(toxic_count) / float(total_count - toxic_count)
        )
        min_toxic_rate = min_odds / (1 + min_odds)
        doc_words = texts.select(
            "group", "label", "part", explode("words").alias("word")
        )
        candidates = materialize(
            _term_counts(doc_words).filter(col("share") >= min_toxic_rate)
        )
        toxic_words = (
            doc_words.filter("label = 1")
            .groupBy("group", "word")
            .agg(F.sum("part").cast("double").alias("part"))
        )
        toxic_words = materialize(toxic_words).withColumn(
            "term", explode(_word_and_stems(col("word")))
        )
        ranked_terms = (
            term
            for page in _paginate_ranked_terms(candidates)
            for term in _with_occurrences(page, toxic_words)
        )
        return cls(
            cls().weights | _select_informative_terms(ranked_terms, min_toxic_rate)
        )

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight over each word and its stems, or 0 if none is in the lexicon."""
        word_weights = _lookup_weights(words, self.weights)
        lengths = pc.utf8_length(words).to_numpy()
        stems = {
            term.removesuffix(STEM_MARK): weight
            for term, weight in self.weights.items()
            if STEM_MARK in term
        }
        for length in {len(stem) for stem in stems}:
            longer_indices = np.flatnonzero(lengths > length)
            prefixes = pc.utf8_slice_codeunits(words.take(longer_indices), 0, length)
            word_weights[longer_indices] = np.maximum(
                word_weights[longer_indices], _lookup_weights(prefixes, stems)
            )
        return word_weights


def _term_counts(doc_words: DataFrame) -> DataFrame:
    """Aggregate the weighted ``toxic`` and ``clean`` counts by ``term``.

    Also returns ``share``, a lower bound on the toxic rate, and ``toxic_uses``, the number of toxic rows.
    """
    label_filters = {"toxic": col("label") == 1, "clean": col("label") == 0}
    word_aggs = (
        F.sum(when(condition, col("part"))).alias(name)
        for name, condition in label_filters.items()
    )
    by_word = doc_words.groupBy("word").agg(
        *word_aggs, F.sum("label").alias("toxic_uses")
    )
    term_aggs = (
        coalesce(F.sum(name).cast("double"), lit(0.0)).alias(name)
        for name in (*label_filters, "toxic_uses")
    )
    by_term = (
        by_word.withColumn("term", explode(_word_and_stems(col("word"))))
        .groupBy("term")
        .agg(*term_aggs)
    )
    return by_term.withColumn(
        "share", _wilson_lower_bound(col("toxic"), col("toxic") + col("clean"))
    )


def _paginate_ranked_terms(candidates: DataFrame) -> Iterator[list[Row]]:
    """Yield all terms by descending ``share`` using keyset pagination. Ties go to the most specific term."""
    term_length = F.length(replace("term", lit(STEM_MARK)))
    sort_key = struct(
        (-col("share")).alias("doubt"), (-term_length).alias("breadth"), "term"
    )
    remaining = ranked = candidates.withColumn("rank", sort_key)
    while page := remaining.orderBy("rank").take(_CANDIDATES_PER_PAGE):
        yield page
        cursor = struct(
            *(lit(value).alias(name) for name, value in page[-1].rank.asDict().items())
        )
        remaining = ranked.filter(col("rank") > cursor)


def _with_occurrences(
    page: list[Row], toxic_words: DataFrame
) -> Iterator[tuple[Row, _Occurrences]]:
    batch_ids = np.cumsum([row.toxic_uses for row in page]) // _SIGHTINGS_PER_FETCH
    for batch_id in np.unique(batch_ids):
        rows = list(compress(page, batch_ids == batch_id))
        terms = toxic_words.sparkSession.createDataFrame(
            pa.table({"term": [row.term for row in rows]})
        )
        occurrences_agg = collect_list(struct("group", xxhash64("word"), "part")).alias(
            "seen"
        )
        collected = (
            toxic_words.join(broadcast(terms), "term")
            .groupBy("term")
            .agg(occurrences_agg)
            .toArrow()
        )
        occurrences = dict(zip(collected["term"].to_pylist(), collected["seen"]))
        for row in rows:
            groups, word_hashes, fractions = (
                column.to_numpy().tolist()
                for column in occurrences[row.term].values.flatten()
            )
            yield row, dict(zip(zip(groups, word_hashes), fractions))


def _select_informative_terms(
    ranked_terms: Iterator[tuple[Row, _Occurrences]], min_toxic_rate: float
) -> dict[str, float]:
    """Greedily select terms by the coverage they add to those already selected.

    A stem is therefore scored only on words that are not yet covered, and a passage shared by toxic texts does not
    add its whole vocabulary to the lexicon.
    """
    weights = {}
    clean_counts = {}
    covered = set()
    insults_per_group = Counter()
    for row, occurrences in ranked_terms:
        uncovered = {
            key: fraction for key, fraction in occurrences.items() if key not in covered
        }
        unexplained_groups = {
            group
            for group, _ in uncovered
            if insults_per_group[group] < _INSULTS_THAT_EXPLAIN
        }
        if len(unexplained_groups) < _MIN_DOCUMENTS:
            continue
        subsumed_terms = [
            term
            for term in clean_counts
            if STEM_MARK in row.term and term.startswith(row.term[:-1])
        ]
        toxic = fsum(uncovered.values())
        clean = max(0, row.clean - sum(clean_counts[term] for term in subsumed_terms))
        weight = toxic / (toxic + clean + 1)
        if weight >= min_toxic_rate:
            weights[row.term], clean_counts[row.term] = weight, clean
            covered.update(uncovered)
            for (group, _), fraction in sorted(uncovered.items()):
                insults_per_group[group] += fraction
    return weights


def _lookup_weights(terms: pa.Array, weights: dict[str, float]) -> np.ndarray:
    indices = (
        pc.index_in(terms, pa.array(weights, pa.string()))
        .fill_null(len(weights))
        .to_numpy()
    )
    return np.array([*weights.values(), 0.0])[indices]


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = Tokens(texts)
    first_indices = np.sort(
        np.unique(tokens.hashes + tokens.owners.astype(np.uint64), return_index=True)[1]
    )
    offsets = np.searchsorted(first_indices, tokens.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, tokens.spellings.take(first_indices))


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its stems."""
    stems = (concat(word.substr(1, size), lit(STEM_MARK)) for size in STEM_LENGTHS)
    return F.slice(
        array(word, *stems), 1, 1 + greatest(F.length(word) - STEM_LENGTHS[0], lit(0))
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z_squared = _Z_SCORE**2
    return (
        successes
        + z_squared / 2
        - _Z_SCORE * sqrt(successes * (trials - successes) / trials + z_squared / 4)
    ) / (trials + z_squared)
