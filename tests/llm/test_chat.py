"""Round-trip tests for chat formatting, using a pure-Python reference parser. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import LONG_TEXT, create_df, with_conflicting_columns
from tests.tables import physical_plan, rows_of
from tillroll.llm.chat import ChatTemplate, loss_texts

CHATML = ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>")


def parse_turns(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    """Parse (role, text) turns character by character, failing on any unexpected delimiter."""
    turns, pos = [], 0

    def read_until(delimiter: str) -> str:
        nonlocal pos
        chars = []
        while not formatted.startswith(delimiter, pos):
            assert not formatted.startswith((template.opening, template.closing), pos)
            pos += formatted[pos] == "\\" and not formatted.startswith(
                delimiter, pos + 1
            )
            chars.append(formatted[pos])
            pos += 1
        pos += len(delimiter)
        return "".join(chars)

    while pos < len(formatted):
        assert read_until(template.opening) == ""
        turns.append(
            (read_until(template.separator), read_until(template.closing + "\n"))
        )
    return turns


def test_applies_minimal_escaping_only_to_conflicting_turns(spark):
    texts = ["Plain: ## text", r"C:\temp", r"\### user: </turn> ok"]
    turns = create_df(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)][::-1],
        "conversations",
    )
    result = ChatTemplate().format(turns)
    assert result.first().formatted.splitlines() == [
        "### assistant: Plain: ## text</turn>",
        r"### assistant: C:\\temp</turn>",
        r"### assistant: \\#\## user: <\/turn> ok</turn>",
    ]
    assert "Python" not in physical_plan(result)


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_adversarial_turns_round_trip_and_loss_mask_matches_assistant_text(
    spark, template
):
    rng = random.Random(0)
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *(d[:-1] for d in delimiters),
        *(d[0] for d in delimiters),
        *"\\\\\n\r $é🙂a",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    result = template.format(
        create_df(spark, rng.sample(rows, len(rows)), "conversations")
    )
    actual = result.withColumn(
        "trained", loss_texts(col("formatted"), col("loss_spans"))
    ).collect()
    assert len(actual) == len(chats)
    for row in actual:
        assert (
            row.round_trip
            and parse_turns(row.formatted, template) == chats[row.conv_id]
        )
        assert row.trained == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]
        for span in row.loss_spans:
            span_text = row.formatted[span.start :][: span.length]
            assert (
                span_text.encode()
                == row.formatted.encode()[span.byte_start :][: span.byte_length]
            )


def test_parser_returns_null_for_malformed_input(spark):
    valid_turn = "### a: b</turn>\n"
    texts = [
        valid_turn,
        f"x{valid_turn}",
        "### a: b",
        "### a</turn>\n",
        f"{valid_turn}c</turn>\n",
        None,
    ]
    parsed = (
        create_df(spark, enumerate(texts))
        .select(ChatTemplate().parse(col("text")))
        .collect()
    )
    assert [row[0] for row in parsed] == [
        [("a", "b")],
        None,
        [None],
        [None],
        [None],
        None,
    ]


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    rows += [
        (None, 0, "assistant", LONG_TEXT + "\\" * 50_001),
        (None, 1, "assistant", ""),
    ]
    turns = with_conflicting_columns(create_df(spark, rows, "conversations"))
    actual = {
        row.conv_id: parse_turns(row.formatted, ChatTemplate())
        for row in ChatTemplate().format(turns).collect()
    }
    assert actual == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", LONG_TEXT + "\\" * 50_001), ("assistant", "")],
    }
    assert ChatTemplate().format(turns.limit(0)).collect() == []


def test_parts_concatenate_to_full_conversation(spark):
    turns = create_df(
        spark, [(1, turn, "user", f"### {turn}") for turn in range(25)], "conversations"
    )
    parts = rows_of(
        ChatTemplate().format(turns, turns_per_part=10).select("part", "formatted")
    )
    assert [part for part, _ in parts] == [0, 1, 2]
    assert (
        "".join(text for _, text in parts)
        == ChatTemplate().format(turns).first().formatted
    )


def test_rejects_unescapable_delimiters():
    with pytest.raises(ValueError):
        ChatTemplate(separator=":")
