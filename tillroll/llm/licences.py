"""Detect licence notices and texts by the Dice coefficient of word bigrams. Uses built-in functions only, no shuffle.

A notice is a small part of a document, so passages of every size are compared: the whole text, and runs of a few
paragraphs, lines or sentences. Each template is also compared with sliding windows of the same word count, which
detects it inside a sentence. Dice is 2|P ∩ T| / (|P| + |T|) for the distinct bigrams of a passage and a template.
Three filters prune nearly all comparisons without losing any match:

- Dice is at most 2 min(|P|, |T|) / (|P| + |T|), so only templates of about a passage's size are candidates.
- A text must contain one of a template's anchor words, or too few bigrams remain to reach the threshold.
- A window shares no more bigrams with a template than the whole text does.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.corpus import plain_text, read_corpus
from tillroll.llm.licence_templates import TEMPLATES, Template
from tillroll.operators.columns import evaluate_once, with_pushdown_barrier

# Text that varies between copies of the same licence: the copyright line and the version format.
_IGNORED_TEXT_PATTERN = "|".join(
    (
        r"(?:copyright|©)(?: \(c\)| ©)? \d{4}[^\n.!?;]{0,80}?(?=all rights|licen[cs]ed|[\n.!?;]|$)",
        r"v(?:ersion |\. ?)?(?=\d)",
        r"\.0(?!\d)",
    )
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_BREAK = r"(?<=[.!?;])\s+(?!\d)"

# Delimiters for splitting a text into parts: paragraphs, lines, multi-line sentences, and sentences within a line.
_BREAKS = (
    _PARAGRAPH_BREAK,
    r"\n",
    f"{_PARAGRAPH_BREAK}|{_SENTENCE_BREAK}",
    rf"\n|{_SENTENCE_BREAK}",
)

_TEMPLATES_SCHEMA = (
    "array<struct<licence: string, terms: string, length: int, bigrams: array<string>>>"
)
_MATCHES_SCHEMA = (
    "array<struct<dice: double, shared: int, licence: string, terms: string>>"
)


def normalised_words(text: Column) -> Column:
    """Tokenise into lowercase alphanumeric words, unifying "licence" and stripping copyright lines and "version"."""
    cleaned = replace(
        regexp_replace(lower(text), _IGNORED_TEXT_PATTERN, " "),
        lit("licence"),
        lit("license"),
    )
    return regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}]+"), 0)


def word_bigrams(words: Column) -> Column:
    return array_compact(
        transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
    )


def bigrams(words: Column) -> Column:
    return array_distinct(word_bigrams(words))


@dataclass(frozen=True)
class LicenceScanner:
    """Matches texts against ``templates`` embedded in the query plan, requiring a Dice score of at least ``threshold``.

    A passage is the whole text, up to ``parts_per_run`` consecutive paragraphs, lines or sentences, or any sliding
    window with a template's word count. When matching windows overlap, only the best is kept.
    """

    templates: Sequence[Template] = TEMPLATES
    threshold: float = 0.8
    parts_per_run: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.parts_per_run < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and parts_per_run must be positive"
            )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add the ``matches`` in each row's full ``text``, and the best match's ``licence``, ``terms`` and ``dice``.

        Existing columns with these names are replaced. Each passage is assigned to its most similar template, and each
        licence is listed once, best first. Ties are broken by ``shared`` bigram count, then by name, both descending.
        A text that is null, empty or names no licence gets no matches and nulls in the other three columns. Duplicate
        rows get identical results, and empty input gives empty output.
        """
        matched = with_pushdown_barrier(
            docs.drop("matches"), matches=self._matches(docs.sparkSession, plain_text())
        )
        return matched.withColumns(
            {name: get("matches", 0)[name] for name in ("licence", "terms", "dice")}
        )

    def _matches(self, spark: SparkSession, text: Column) -> Column:
        prepared = self._prepared(spark)
        templates = from_json(lit(json.dumps(prepared)), _TEMPLATES_SCHEMA)
        anchors = self._anchors([template["bigrams"] for template in prepared])

        def has_anchor(words: Column) -> Column:
            return exists(words, lambda word: word.isin(anchors))

        passages = _candidate_passages(text, has_anchor, self.parts_per_run)
        best_matches = transform(
            transform(passages, bigrams),
            lambda passage: self._nearest(passage, templates),
        )
        passage_matches = F.filter(
            best_matches, lambda match: match["dice"] >= self.threshold
        )

        def find_matches(words: Column) -> Column:
            anchor_positions = array_compact(
                transform(words, lambda word, pos: when(word.isin(anchors), pos))
            )
            indexed_text = struct(
                word_bigrams(words).alias("pairs"), anchor_positions.alias("anchors")
            )
            window_matches = _deduplicate_overlapping_matches(
                evaluate_once(indexed_text, lambda x: self._windows(x, templates))
            )
            ranked = sort_array(concat(passage_matches, window_matches), asc=False)
            return when(has_anchor(words), evaluate_once(ranked, _best_per_licence))

        return coalesce(
            evaluate_once(normalised_words(text), find_matches),
            array().cast(_MATCHES_SCHEMA),
        )

    def _windows(self, text: Column, templates: Column) -> Column:
        """Return each matching window's ``match`` and the positions of its ``first`` and ``last`` shared bigram.

        ``text`` is a struct of all word bigrams in order (``pairs``) and the anchor word positions (``anchors``).
        """
        text_bigrams = text["pairs"]
        word_count = size(text["pairs"]) + 1

        def filter_templates(known_bigrams: Column) -> Column:
            def can_match(template: Column) -> Column:
                def can_reach_threshold(overlap: Column) -> Column:
                    return (
                        2 * overlap / (overlap + size(template["bigrams"]))
                        >= self.threshold
                    )

                overlap = size(array_intersect(known_bigrams, template["bigrams"]))
                return (
                    (template["length"] <= word_count)
                    & can_reach_threshold(size(known_bigrams))
                    & evaluate_once(overlap, can_reach_threshold)
                )

            return F.filter(templates, can_match)

        def match_windows(template: Column) -> Column:
            length = template["length"]
            template_bigrams = template["bigrams"]

            def get_window_starts(anchor: Column) -> Column:
                return sequence(
                    greatest(anchor - length + 1, lit(0)),
                    least(anchor, word_count - length),
                )

            def score_window(start: Column) -> Column:
                window = array_distinct(F.slice(text_bigrams, start + 1, length - 1))
                return struct(
                    start.alias("start"),
                    _match_template(window, template).alias("match"),
                )

            def add_span(window: Column) -> Column:
                positions = sequence(window["start"], window["start"] + length - 2)
                shared_positions = F.filter(
                    positions,
                    lambda i: array_contains(template_bigrams, text_bigrams[i]),
                )
                span = array_min(shared_positions).alias("first"), array_max(
                    shared_positions
                ).alias("last")
                return struct(*span, window["match"].alias("match"))

            windows = transform(
                array_distinct(flatten(transform(text["anchors"], get_window_starts))),
                score_window,
            )
            return transform(
                F.filter(
                    windows, lambda window: window["match"]["dice"] >= self.threshold
                ),
                add_span,
            )

        known_bigrams = array_intersect(
            text_bigrams, array_distinct(flatten(templates["bigrams"]))
        )
        return flatten(
            transform(evaluate_once(known_bigrams, filter_templates), match_windows)
        )

    def _nearest(self, passage: Column, templates: Column) -> Column:
        def can_match(template: Column) -> Column:
            return (
                _dice(
                    least(size(passage), size(template["bigrams"])), passage, template
                )
                >= self.threshold
            )

        return array_max(
            transform(
                F.filter(templates, can_match),
                lambda template: _match_template(passage, template),
            )
        )

    def _prepared(self, spark: SparkSession) -> list[dict]:
        """Return the templates with their bigrams, computed with the same expression used for passages."""
        texts = from_json(
            lit(json.dumps([template.text for template in self.templates])),
            "array<string>",
        )
        words = transform(texts, normalised_words)
        features = spark.range(1, numPartitions=1).select(
            transform(words, size), transform(words, bigrams)
        )
        return [
            {
                "licence": template.licence,
                "terms": template.terms,
                "length": length,
                "bigrams": template_bigrams,
            }
            for template, length, template_bigrams in zip(
                self.templates, *features.first()
            )
            if template_bigrams
        ]

    def _anchors(self, templates: list[list[str]]) -> list[str]:
        """Select anchor words such that every match contains at least one.

        Anchors are reused across templates where possible. Long words are preferred because they tend to be rare.
        """
        anchors: set[str] = set()
        for template in sorted(templates, key=len):
            pairs = [bigram.split(" ") for bigram in template]
            uncovered = list(filter(anchors.isdisjoint, pairs))
            while 2 * len(uncovered) / (len(uncovered) + len(pairs)) >= self.threshold:
                anchors.add(max((word for pair in uncovered for word in pair), key=len))
                uncovered = list(filter(anchors.isdisjoint, uncovered))
        return sorted(anchors)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all ``licences`` that it names or reproduces."""
    scanned = LicenceScanner().scan(read_corpus(spark, data_dir))
    return scanned.select(
        "doc_id", "licence", "terms", "dice", col("matches.licence").alias("licences")
    )


def _dice(overlap: Column, passage: Column, template: Column) -> Column:
    return 2 * overlap / (size(passage) + size(template["bigrams"]))


def _match_template(passage: Column, template: Column) -> Column:
    def build_match(overlap: Column) -> Column:
        fields = (template[name].alias(name) for name in ("licence", "terms"))
        return struct(
            _dice(overlap, passage, template).alias("dice"),
            overlap.alias("shared"),
            *fields,
        )

    return evaluate_once(
        size(array_intersect(passage, template["bigrams"])), build_match
    )


def _candidate_passages(
    text: Column, has_anchor: Callable[[Column], Column], parts_per_run: int
) -> Column:
    """Return the words of each distinct passage containing an anchor. Parts are normalised once, not once per run."""

    def build_part(words: Column) -> Column:
        return struct(
            array_join(words, " ").alias("words"), has_anchor(words).alias("anchored")
        )

    def normalise_parts(texts: Column) -> Column:
        return transform(
            F.filter(transform(texts, normalised_words), lambda words: size(words) > 0),
            build_part,
        )

    def build_anchored_runs(parts: Column) -> Column:
        def get_runs_from(_: Column, start: Column) -> Column:
            ends = sequence(start, least(start + parts_per_run, size(parts)) - 1)
            runs = transform(
                ends,
                lambda end: transform(sequence(start, end), lambda index: parts[index]),
            )
            return F.filter(runs, lambda run: array_contains(run["anchored"], True))

        return transform(
            flatten(transform(parts, get_runs_from)),
            lambda run: array_join(run["words"], " "),
        )

    splits = array(array(text), *(split(text, pattern) for pattern in _BREAKS))
    passages = flatten(
        transform(transform(splits, normalise_parts), build_anchored_runs)
    )
    return transform(array_distinct(passages), lambda passage: split(passage, " "))


def _deduplicate_overlapping_matches(windows: Column) -> Column:
    """Keep the best of overlapping matches, so that one notice does not also match similarly worded licences."""

    def build_state(finalised: Column, match: Column, last: Column) -> Column:
        return struct(
            finalised.alias("settled"), match.alias("match"), last.alias("last")
        )

    def finalise(acc: Column) -> Column:
        return array_compact(array_union(acc["settled"], array(acc["match"])))

    def merge(acc: Column, window: Column) -> Column:
        return (
            when(
                window["first"] > acc["last"],
                build_state(finalise(acc), window["match"], window["last"]),
            )
            .when(
                window["match"] > acc["match"],
                build_state(acc["settled"], window["match"], window["last"]),
            )
            .otherwise(acc)
        )

    empty = array().cast(_MATCHES_SCHEMA)
    return aggregate(
        sort_array(windows), build_state(empty, get(empty, 0), lit(-1)), merge, finalise
    )


def _best_per_licence(ranked: Column) -> Column:
    return F.filter(
        ranked,
        lambda match, index: array_position(ranked["licence"], match["licence"])
        == index + 1,
    )
