"""Format conversations for training, with round-trip validation against the template. Uses only built-in functions.

    conversation = { turn }
    turn         = opening, role, separator, text, closing, line break

In a role or text, a backslash escapes the next character. Each turn is rendered unescaped, parsed back and compared
with its source. Escaping increases only while the two differ, so unambiguous text is left unchanged.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from tillroll.llm.corpus import plain_text, read_corpus
from tillroll.operators.columns import evaluate_once, with_pushdown_barrier

_FIELDS = ("role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters of a chat format, and the role whose texts contribute to the training loss."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            len(delim) < 2 or "\\" in delim
            for delim in (self.opening, self.separator, self.closing)
        ):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    def format(self, turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
        """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

        ``formatted`` is the rendered text. ``loss_spans`` holds the zero-based span of each text of the trained role,
        in code points (``start``, ``length``) and UTF-8 bytes (``byte_start``, ``byte_length``). ``round_trip`` is
        true if parsing ``formatted`` reproduces the source turns, which always holds for the default template.

        With ``turns_per_part``, a conversation is split by turn number into one row per ``part``, whose texts
        concatenate to the full text. This spreads a conversation of any length across tasks; otherwise ``part`` is 0.

        Turns are ordered by ``turn``, nulls last, with ties broken by rendered text. Duplicate rows are separate turns.
        A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns
        are ignored. Texts may have any length, and empty input gives empty output.
        """
        part = (
            floor(col("turn") / turns_per_part)
            if turns_per_part
            else lit(0).cast("bigint")
        )
        content_cols = [plain_text(name).alias(name) for name in _FIELDS]
        source = turns.select("conv_id", part.alias("part"), "turn", *content_cols)
        rendered = with_pushdown_barrier(
            source, rendered=self.render(col("role"), col("text"))
        ).select(
            "conv_id",
            "part",
            "turn",
            "rendered",
            (col("role") == self.trained_role).alias("trained"),
            _hash_turn(struct(*_FIELDS)).alias("source_digest"),
        )
        turn_window = Window.partitionBy("conv_id", "part").orderBy(
            asc_nulls_last("turn"), "rendered"
        )
        preceding = turn_window.rowsBetween(Window.unboundedPreceding, -1)
        span = struct(
            *self._text_span("", F.length, preceding),
            *self._text_span("byte_", octet_length, preceding),
        )
        with_spans = rendered.withColumn("span", span)
        turn = struct("span", "trained", "rendered", "source_digest")
        conversations = with_spans.groupBy("conv_id", "part").agg(
            sort_array(collect_list(turn)).alias("turns")
        )
        return with_pushdown_barrier(
            conversations, formatted=array_join("turns.rendered", "")
        ).select(
            "conv_id",
            "part",
            "formatted",
            F.filter("turns", lambda x: x["trained"])["span"].alias("loss_spans"),
            transform(self.parse(col("formatted")), _hash_turn)
            .eqNullSafe(col("turns.source_digest"))
            .alias("round_trip"),
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the least escaping that round-trips: none, backslashes only, or delimiters too."""
        delimiters = [self.opening, self.closing]
        attempts = [
            self._turn(role, text),
            self._turn(_escape(role, []), _escape(text, [])),
            self._turn(
                _escape(role, [*delimiters, self.separator]), _escape(text, delimiters)
            ),
        ]
        source = array(struct(role.alias("role"), text.alias("text")))
        return coalesce(
            *(
                when(self.parse(attempt) == source, attempt)
                for attempt in attempts[:-1]
            ),
            attempts[-1],
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``.

        A malformed turn is null. The array itself is null if the text does not start with the opening delimiter.
        """
        segments = split(formatted, re.escape(self.opening))
        turns = transform(
            F.filter(segments, lambda _, index: index > 0), self._parse_turn
        )
        return when(formatted.startswith(self.opening), turns)

    def _turn(self, role: Column, text: Column) -> Column:
        return concat(
            lit(self.opening), role, lit(self.separator), text, lit(f"{self.closing}\n")
        )

    def _parse_turn(self, segment: Column) -> Column:
        body = substring_index(segment, self.closing, 1)
        role = substring_index(body, self.separator, 1)
        text = substr(body, F.length(role) + len(self.separator) + 1)
        well_formed = body.contains(self.separator) & (
            segment == concat(body, lit(f"{self.closing}\n"))
        )
        return when(
            well_formed,
            struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    def _text_span(
        self, prefix: str, length_fn: Callable[[Column], Column], preceding: WindowSpec
    ) -> list[Column]:
        """Return the start offset and length of a ``rendered`` turn's text within its conversation."""
        rendered = col("rendered")
        role = substring_index(
            substr(rendered, lit(len(self.opening) + 1)), self.separator, 1
        )
        header_length = length_fn(role) + length_fn(lit(self.opening + self.separator))
        start = (
            coalesce(F.sum(length_fn(rendered)).over(preceding), lit(0)) + header_length
        )
        length = (
            length_fn(rendered) - header_length - length_fn(lit(f"{self.closing}\n"))
        )
        return [
            start.cast("int").alias(f"{prefix}start"),
            length.alias(f"{prefix}length"),
        ]


def unescape(content: Column) -> Column:
    return regexp_replace(content, r"(?s)\\(.)", "$1")


def loss_texts(formatted: Column, spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss spans."""

    def extract_spans(encoded: Column) -> Column:
        slices = transform(
            spans,
            lambda span: substr(encoded, span["byte_start"] + 1, span["byte_length"]),
        )
        return transform(slices.cast("array<string>"), unescape)

    return evaluate_once(formatted.cast("binary"), extract_spans)


def formatted_conversations(
    spark: SparkSession, data_dir: str, turns_per_part: int = 1000
) -> DataFrame:
    """Format every conversation as training text with loss spans, splitting very long ones into parts."""
    return ChatTemplate().format(
        read_corpus(spark, data_dir, "conversations"), turns_per_part
    )


def _escape(content: Column, delimiters: list[str]) -> Column:
    """Double each backslash and insert one after the first character of each delimiter, including overlapping ones."""
    patterns = [
        r"\\",
        *(f"{re.escape(delim[0])}(?={re.escape(delim[1:])})" for delim in delimiters),
    ]
    return regexp_replace(content, "|".join(patterns), r"$0\\")


def _hash_turn(turn: Column) -> Column:
    return unhex(md5(concat(md5(turn["role"]), turn["text"])))
