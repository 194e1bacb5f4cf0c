"""Synthetic edge-case shop data: boundary values, low-cardinality IDs, tied timestamps, duplicates and malformed text."""

import random

from tests.tables import as_json, timestamp_at, log_line, make_message, format_timestamp

# Offsets in seconds that fall exactly on, just inside and just outside the queries' window boundaries.
BASE_TIME_OFFSETS = [-604800, -86400, -1800, -120, 0, 9000, 86400]
STEPS = [0, 0, 0, 1, 119, 120, 121, 240, 599, 600, 601, 1799, 1800, 1801]
DELAYS = [-3.5, 0, 0.4, 5, 5.999, 6, 599, 600, 601, 1199.999, 1200, 86400, 86401]

USERS = ["7"] * 8 + ["07", "8", "9", "10", "11", "12", "访客", "🎓", "～", "", None]
COURSES = ["1"] * 5 + ["01", "2", "3", "4", "5", "a/b", "🎓", "～", "", None]
EDGE_CASE_FEES = [
    "-5",
    "+8",
    "007",
    "5000000000",
    " 9",
    "9\n",
    "1.5",
    "٣",
    "9" * 19,
    "",
    None,
]
FEES = ["10", "25", "0", "399", "7"] * 6 + EDGE_CASE_FEES
FLAGS = ["1"] * 8 + ["0"] * 6 + ["01", "1 ", "true", "", None]
EDGE_CASE_TIMES = [
    None,
    "",
    "2024",
    "20240310",
    "20240310001",
    "202403100015",
    "20240310001500250",
    "2024-03-10 00:15:00",
    "20240230101500",
    "20240310250000",
    "20240310001560",
    "20240310001500\n",
    "19691231235959",
    "20310101000000",
    "../*{a}%=00000",
    "二〇二四〇三🎓〇十二时三十分",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "null",
    "{}",
    "[1]",
    "send failed",
    '{"heartbeat":"ok","note":null,"tag":""}',
    '{"time":"20240310000000","fee":"7","flag":"1"',
    '{"time":"20240310000000","fee":"7","flag":"1"} trailing',
    '{"Time":"20240310000000","Fee":"7","Flag":"1"}',
    '{"time":20240310000000,"userid":7,"fee":7,"flag":1}',
    "{time:'20240310000000',userid:'7',fee:'7',flag:'1'}",
    '{\n"coupon":{"fee":"1","flag":"1"},\r\n"time":"20240310000000","fee":"7","flag":"\\u0031"}',
]
ADDRESSES = ["10.0.0.1"] * 6 + [
    "10.0.0.2",
    "10.0.0.3",
    "192.0.2.9",
    "2001:db8::1",
    "host.example",
]
REQUESTS = [
    f"GET /course/{course} HTTP/1.1" for course in COURSES if course is not None
] + [
    "GET / HTTP/1.1",
    "POST /course/1?tab=2 HTTP/1.1",
    "GET /Course/1 HTTP/1.1",
    "GET ?only HTTP/1.1",
    "GET  /course/1 HTTP/1.1",
    "-",
    "",
]
REFERERS = [
    "-",
    "",
    "https://learn.example/",
    "https://learn.example/course/1?tab=2",
    "https://learn.example/course/2",
    "https://LEARN.example/x",
    "https://learn.example.evil.example/",
    "https://Find.example/?q=1",
    "http://notes.example:8080/post",
    "https:///nothing",
    "ftp://files.example/",
]
EDGE_CASE_LINES = [
    None,
    "",
    "[warn] worker restarted",
    log_line()[:60],
    "1\n2\n3\n4\n5\n200\n7\n8\n9",
    f"first line\nproxy: {log_line()} 0.004\nlast line",
    log_line().replace("10/Mar", "30/Feb"),
    log_line().replace("Mar", "mar"),
    log_line().replace("10/Mar/2024:00:00:00 +0000", "2024-03-10T00:00:00Z"),
]


def build_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    archived_orders = _generate_orders(rng, 400)
    return {
        "order_archive": [order for _, order in archived_orders] + [(None,) * 6],
        "order_messages": _generate_messages(
            rng, _generate_orders(rng, 350) + rng.sample(archived_orders, 80)
        ),
        "access_lines": _generate_access_lines(rng),
        "offset_commits": _generate_commits(rng),
        "counter_store": _generate_counters(),
        "block_entries": [
            *[
                ("userid", "8"),
                ("userid", "8"),
                ("userid", ""),
                ("userid", None),
                ("userid", " 9"),
                ("USERID", "10"),
            ],
            *[
                ("ip", "10.0.0.2"),
                ("ip", "10.0.0.2"),
                ("ip", ""),
                ("ip", None),
                (None, "10.0.0.3"),
                ("ip", "7"),
            ],
        ],
        "documents": list(
            enumerate(
                [None, "", " \t", "A a\x0ba, B\r\nÄb", "a b x\fX", "b b b", "b b b"]
            )
        ),
    }


def _random_time_offset(rng: random.Random) -> int:
    return rng.choice(BASE_TIME_OFFSETS) + rng.choice(STEPS)


def _generate_orders(rng: random.Random, count: int) -> list[tuple[int, tuple]]:
    orders = []
    for _ in range(count):
        event_seconds = _random_time_offset(rng)
        time = (
            rng.choice(EDGE_CASE_TIMES)
            if rng.random() < 0.1
            else format_timestamp(event_seconds)
        )
        force_payment_failure = 9000 <= event_seconds < 10800 and rng.random() < 0.9
        flag = "0" if force_payment_failure else rng.choice(FLAGS)
        orderid = (
            rng.choice(["", None])
            if rng.random() < 0.1
            else f"o{rng.randrange(count // 2)}"
        )
        orders.append(
            (
                event_seconds,
                (
                    time,
                    rng.choice(USERS),
                    rng.choice(COURSES),
                    rng.choice(FEES),
                    flag,
                    orderid,
                ),
            )
        )
    return orders + rng.choices(orders, k=count // 5)


def _generate_messages(
    rng: random.Random, orders: list[tuple[int, tuple]]
) -> list[tuple]:
    events = [(event_seconds, as_json(order)) for event_seconds, order in orders] + [
        (0, value) for value in EDGE_CASE_VALUES * 2
    ]
    rng.shuffle(events)
    # Offsets in partition 1 cross a power of two; offsets in partition 2 need more than 32 bits.
    offsets = {0: 0, 1: 65_400, 2: 5_000_000_000, 3: 40}
    messages = []
    for event_seconds, value in events:
        partition = rng.choice([0, 0, 1, 1, 2, 3])
        offsets[partition] += rng.choice([1, 1, 1, 3])
        arrival_seconds = min(event_seconds + rng.choice(DELAYS), 86400 + 1920)
        messages.append(
            make_message(offsets[partition], value, arrival_seconds, partition)
        )
    return messages


def _generate_access_lines(rng: random.Random) -> list[tuple]:
    lines = [
        log_line(
            _random_time_offset(rng),
            rng.choice(ADDRESSES),
            rng.choice(USERS) or "-",
            rng.choice(REQUESTS),
            rng.choice([200, 200, 399, 400, 499, 500, 599, 600]),
            rng.choice(["5", "120", "-", "0", "9" * 19]),
            rng.choice(REFERERS),
            rng.choice(["A/1", "A/1", "B/2 (Phone; Sys 3)", ""]),
            rng.choice([0, 0, 480, -210]),
        )
        for _ in range(300)
    ]
    shared_ip_chain = [
        log_line(ip=f"10.1.0.{i}", user=f"c{i + user_offset}")
        for i in range(6)
        for user_offset in (0, 1)
    ]
    lines += (
        rng.choices(lines, k=30)
        + shared_ip_chain
        + [log_line(ip="10.2.0.1", user="alone")]
        + EDGE_CASE_LINES
    )
    rng.shuffle(lines)
    return list(enumerate(lines))


def _generate_commits(rng: random.Random) -> list[tuple]:
    commits = []
    for group, partitions in {
        "order_counters": [0, 1, 2, 9],
        "order_alerts": [1, 3],
        "retired": [9],
    }.items():
        for partition in partitions:
            base_offset = {1: 65_400, 2: 5_000_000_000}.get(partition, 0)
            for _ in range(6):
                start = base_offset + rng.randrange(0, 220, 10)
                commits.append(
                    (
                        group,
                        partition,
                        start,
                        start + rng.choice([-10, 0, 10, 60]),
                        timestamp_at(rng.randrange(3)),
                    )
                )
    return (
        commits
        + commits[::5]
        + [("order_counters", 2, 0, 6_000_000_000, timestamp_at(9))]
    )


def _generate_counters() -> list[tuple]:
    key = "OrderCount2-20240310"
    return [
        *[
            (key, "total", 5),
            (key, "total00", 2),
            (key, "total🎓x", 3),
            (key, "success", 2),
            (key, "success00", 2),
        ],
        *[
            (key, "fee09", 7),
            (key, "total9", 1),
            (key, "totalall", 1),
            (key, "Total", 1),
            (key, "checked", 1),
        ],
        *[
            ("OrderCount2-20200101", "total", 0),
            ("OrderCount2-20200101", "success", 0),
            ("OrderCount2-", "fee", -1),
        ],
        *[
            ("OrderCount-20240310", "", 3),
            ("OrderCount-20200101", "", 0),
            ("OrderCount-20200101", "x", 9),
        ],
        *[("OrderCount-20190101", "", 4), ("Other", "total", 1), ("Other", "", 1)],
    ]
