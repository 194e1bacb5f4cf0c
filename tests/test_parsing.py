"""Parsing tests for messages, timestamps, log lines and user agents. All inputs, valid or malformed, are synthetic."""

import json
import random
import re
from datetime import UTC, datetime
from hashlib import md5
from itertools import product

import pytest
from pyspark.sql.functions import col, concat_ws

from tests.odd_shop import EDGE_CASE_LINES
from tests.tables import MESSAGE_FIELDS, log_line
from tillroll.functions.agents import (
    browser_family,
    device_type,
    is_automated,
    operating_system,
)
from tillroll.functions.moments import (
    format_date,
    format_timestamp,
    order_moment,
    week_start,
)
from tillroll.functions.records import RECORD_COLUMNS, record_key
from tillroll.functions.text import words
from tillroll.functions.weblog import LINE_FIELDS, LINE_PATTERN, request_moment
from tillroll.operators.orders import parse_messages
from tillroll.operators.requests import extract_log_fields

TIME_FIELD = '"time":"202001091015"'
VALID_MESSAGE = f'{{{TIME_FIELD},"fee":"7"}}'
FULL_MESSAGE = '{"time":"20200109101500","userid":"1","courseid":"2","fee":"7","flag":"1","orderid":"o-1"}'

# Maps each raw message to its expected (parsed fee, rejection reason).
MESSAGES = {
    VALID_MESSAGE: ("7", None),
    FULL_MESSAGE: ("7", None),
    f" \r\n{VALID_MESSAGE}\t\n": ("7", None),
    "{time:'202001091015',fee:'7'}": ("7", None),
    '{"time":202001091015,"fee":-7}': ("-7", None),
    f'{{{TIME_FIELD},"fee":"\\u0037"}}': ("7", None),
    f'{{{TIME_FIELD},"f\\u0065e":"+7"}}': ("+7", None),
    f'{{{TIME_FIELD},"fee":"x","fee":"7"}}': ("7", None),
    f'{{{TIME_FIELD},"fee":"7","coupon":{{"fee":"x"}}}}': ("7", None),
    f'{{{TIME_FIELD},"fee":"-9223372036854775808"}}': ("-9223372036854775808", None),
    f'{{{TIME_FIELD},"fee":-0}}': ("-0", None),
    f'{{{TIME_FIELD},"fee":"7","fee":null}}': (None, "fee"),
    FULL_MESSAGE.replace("}", ',"fee":"x"}'): ("x", "fee"),
    FULL_MESSAGE.replace('"7"', '""'): ("", "fee"),
    FULL_MESSAGE.replace('"7"', '"7\\n"'): ("7\n", "fee"),
    f'{{{TIME_FIELD},"coupon":{{"fee":"7"}}}}': (None, "fee"),
    f'{{{TIME_FIELD},"Fee":"7"}}': (None, "fee"),
    f'{{{TIME_FIELD},"fee":" 7"}}': (" 7", "fee"),
    f'{{{TIME_FIELD},"fee":"9223372036854775808"}}': ("9223372036854775808", "fee"),
    f'{{{TIME_FIELD},"fee":true}}': ("true", "fee"),
    f'{{{TIME_FIELD},"fee":56.5}}': ("56.5", "fee"),
    f'{{{TIME_FIELD},"rate":1.0,"fee" : 56.50 }}': ("56.50", "fee"),
    f'{{{TIME_FIELD},"fee":1e2}}': ("1e2", "fee"),
    f'{{{TIME_FIELD},"fee":"a\\": 1.50, b"}}': ('a": 1.50, b', "fee"),
    '{"time":"20200109101","fee":"x"}': ("x", "time"),
    "{}": (None, "time"),
    VALID_MESSAGE[:-1]: (None, "json"),
    FULL_MESSAGE[:-1]: (None, "json"),
    FULL_MESSAGE.replace("o-1", "o\t1"): (None, "json"),
    f"{FULL_MESSAGE} and more": (None, "json"),
    f"{VALID_MESSAGE}{VALID_MESSAGE}": (None, "json"),
    f"{VALID_MESSAGE},{VALID_MESSAGE}": (None, "json"),
    f"{VALID_MESSAGE},{VALID_MESSAGE}]": (None, "json"),
    f"{VALID_MESSAGE}]": (None, "json"),
    '{"time":"202001091015","fee":"7","flag":"1"},{"time":"end of message"}] junk': (
        None,
        "json",
    ),
    f'{VALID_MESSAGE},{{"time":"{md5(VALID_MESSAGE.encode()).hexdigest()}"}}]': (
        None,
        "json",
    ),
    f"[{VALID_MESSAGE}]": (None, "json"),
    f'{{{TIME_FIELD},"fee":NaN}}': (None, "json"),
    f'{{{TIME_FIELD},"fee":07.50}}': (None, "json"),
    "null": (None, "json"),
    "": (None, "json"),
    None: (None, "null"),
}


def evaluate(spark, column_fn, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


@pytest.mark.parametrize("ids", [(), ("userid", "courseid", "orderid")])
def test_parse_messages_returns_fields_and_first_rejection_reason(spark, ids):
    messages_df = spark.createDataFrame(
        [(value,) for value in MESSAGES], "msg_value string"
    )
    assert {
        row.msg_value: (row.fee, row.reason)
        for row in parse_messages(messages_df, ids).collect()
    } == MESSAGES


def test_nested_values_are_preserved_verbatim(spark):
    values = [
        '{"a":1.50}',
        "[1.50, 2]",
        "[ ]",
        r"""{ userid: [{'b': "}]\"é"}, 1e2] }""",
    ]
    values.append("[" * 16 + "1.0" + "]" * 16)
    messages = [
        f'{{{TIME_FIELD}, "userid" : {value},"note":{{"userid":[0]}},"fee":1.50}}'
        for value in values
    ]
    messages += [
        '{userid:[1.0],"my userid":[2.0]}',
        '{"userid":[1.0],"userid":"[\\u0041"}',
        '{"userid":[01]}',
    ]
    parsed = parse_messages(
        spark.createDataFrame([(text,) for text in messages], "msg_value string")
    ).collect()
    assert [row.userid for row in parsed] == [*values, "[1.0]", "[A", None]


def random_message(rng: random.Random) -> str:
    """Generate a random JSON object that may have duplicate keys, JSON-like strings and edge-case numbers.

    About one in five messages is corrupted by deleting a character.
    """
    keys = [*MESSAGE_FIELDS, "coffee", "Fee", ":", ",", ""]
    strings = [json.dumps(text) for text in [*keys, "7", "fee:1.50,", "[x]"]]
    edge_cases = [
        '"{"',
        '"a b"',
        r'"\"fee\":\"1"',
        r'"\\"',
        '"é"',
        "null",
        "true",
        "7",
        "-0",
        "1.50",
        "0.0001",
        "2E+3",
    ]
    values = strings if rng.random() < 0.5 else strings + edge_cases
    text = (
        "{"
        + ",".join(
            f'"{rng.choice(keys)}":{rng.choice(values)}'
            for _ in range(rng.randrange(8))
        )
        + "}"
    )
    drop_index = rng.randrange(len(text) * 5)
    return text[:drop_index] + text[drop_index + 1 :]


def test_parse_messages_matches_stdlib_json_on_random_input(spark):
    def expected_fields(text: str) -> tuple:
        try:
            return tuple(
                map(
                    json.loads(text, parse_int=str, parse_float=str).get, MESSAGE_FIELDS
                )
            )
        except ValueError:
            return (None,) * len(MESSAGE_FIELDS)

    rng = random.Random(0)
    messages_df = spark.createDataFrame(
        [(random_message(rng),) for _ in range(5000)], "msg_value string"
    )
    for text, *actual in (
        parse_messages(messages_df).select("msg_value", *RECORD_COLUMNS).collect()
    ):
        assert actual == [
            "true" if value is True else value for value in expected_fields(text)
        ], text


def test_distinct_records_have_distinct_keys(spark):
    records_df = spark.createDataFrame(
        product([None, "", ",", "1"], repeat=len(RECORD_COLUMNS)), RECORD_COLUMNS
    )
    assert records_df.select(record_key()).distinct().count() == records_df.count()


def test_parses_fields_after_very_long_string_value(spark):
    value = (
        json.dumps({"note": 'say "x": 1.50, ' * 20_000, "time": "202001091015"})[:-1]
        + ',"fee":1.50}'
    )
    parsed = parse_messages(
        spark.createDataFrame([(value,)], "msg_value string")
    ).first()
    assert (parsed.order_time, parsed.fee) == ("202001091015", "1.50")


def test_valid_timestamps_round_trip_regardless_of_session_time_zone(spark):
    times = [
        "20240310023000",
        "20240310060000",
        "20241103013000",
        "20240229235959",
        "19691231235959",
        "09990101000000",
    ]
    assert (
        evaluate(spark, lambda text: format_timestamp(order_moment(text)), times)
        == times
    )
    assert evaluate(spark, lambda text: format_date(order_moment(text)), times) == [
        time[:8] for time in times
    ]
    assert evaluate(spark, order_moment, ["19700101000001"]) == [1]


def test_invalid_timestamps_parse_to_null(spark):
    times = [
        "20230229000000",
        "20240101240000",
        "20240101006000",
        "20240101000060",
        "2024010100000",
        " 0240101000000",
    ]
    assert evaluate(spark, order_moment, times) == [None] * len(times)


def test_month_and_day_validation_matches_stdlib_datetime(spark):
    def expected_timestamp(year: int, month: int, day: int) -> float | None:
        try:
            return datetime(year, month, day, 23, 59, 59, tzinfo=UTC).timestamp()
        except ValueError:
            return None

    dates = list(
        product([1, 1582, 1900, 2000, 2023, 9999], [*range(15), 99], range(100))
    )
    texts = [f"{year:04}{month:02}{day:02}235959" for year, month, day in dates]
    assert evaluate(spark, order_moment, texts) == [
        expected_timestamp(*date) for date in dates
    ]


def test_weeks_start_on_monday(spark):
    mondays = {
        "20240310235959": "20240304",
        "20240311000000": "20240311",
        "19700101000000": "19691229",
    }
    assert evaluate(
        spark, lambda text: format_date(week_start(order_moment(text))), mondays
    ) == list(mondays.values())


def test_request_timestamps_are_parsed_with_their_utc_offset(spark):
    expected = {
        "[01/Jan/1970:08:00:01 +0800]": 1,
        "[31/Dec/1969:20:30:00 -0330]": 0,
        "[01/Sep/1970:00:00:00 -0000]": 243 * 86400,
        "[01/JAN/1970:00:00:00 +0000]": None,
        "[01/Jan/1970:24:00:00 +0000]": None,
        "[01/Jan/1970:00:00:00 +0060]": None,
        "[1/Jan/1970:00:00:00 +0000]": None,
    }
    assert evaluate(spark, request_moment, expected) == list(expected.values())


def test_log_fields_equal_capture_groups_of_leftmost_match(spark):
    lines = [line for line in EDGE_CASE_LINES if line] + [
        log_line(ip="1234.5.6.7"),
        log_line(ip="::1", agent='quoted \\"name\\" $1'),
        log_line(request=f"GET /?q={'x' * 100_000} HTTP/1.1"),
        log_line(user="first") + " " + log_line(user="second"),
    ]
    parsed_df = extract_log_fields(
        spark.createDataFrame([(line,) for line in lines], "log_line string")
    )
    for row in parsed_df.collect():
        match = re.search(LINE_PATTERN, row.log_line, re.ASCII)
        assert row.matched == bool(match)
        assert tuple(row[name] for name in LINE_FIELDS) == (
            match.groups("") if match else (None,) * 9
        )


def test_user_agents_are_classified_by_name_or_format(spark):
    webkit = "AppleWebKit/537.36 (KHTML, like Gecko)"
    agents = {
        f"Mozilla/5.0 (Windows NT 10.0; x64) {webkit} Chrome/120.0 Safari/537.36 Edg/120.0": "Edge|Windows|Desktop",
        f"Mozilla/5.0 (Linux; Android 14) {webkit} Chrome/120.0 Mobile Safari/537.36": "Chrome|Android|Phone",
        f"Mozilla/5.0 (Linux; Android 14) {webkit} Chrome/120.0 Safari/537.36": "Chrome|Android|Tablet",
        f"Mozilla/5.0 (iPad; CPU OS 17_2 like Mac OS X) {webkit} Mobile/15E148 Safari/604.1": "Safari|iOS|Tablet",
        "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0": "Firefox|Linux|Desktop",
        "Mozilla/5.0 (compatible; Examplebot/2.1; +https://crawl.example/)": "Examplebot|Unknown|Crawler",
        "Lantern/3.0 (Phone; Orbit OS 14)": "Lantern|Orbit OS|Phone",
        "curl/8.4.0": "curl|Unknown|Script",
        "-": "Unknown|Unknown|Unknown",
    }

    def classify(agent):
        return concat_ws(
            "|", browser_family(agent), operating_system(agent), device_type(agent)
        )

    assert evaluate(spark, classify, agents) == list(agents.values())
    assert evaluate(spark, is_automated, agents) == [
        label.endswith(("Crawler", "Script")) for label in agents.values()
    ]


def test_words_are_lowercased_and_split_on_ascii_whitespace_only(spark):
    assert evaluate(spark, words, [" A,\tÄ\x0bΟΔΟΣ\fİ x y\r\n", "", None]) == [
        ["a,", "ä", "οδος", "İ".lower(), "x y"],
        [],
        None,
    ]
