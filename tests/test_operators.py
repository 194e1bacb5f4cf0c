"""Compare the skew-safe operators with brute-force results, forcing their splitting logic on small inputs."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, spark_partition_id

from tests.tables import physical_plan, record, rows_of
from tillroll.operators import components, copurchase, lookup, ordered, pagerank
from tillroll.operators.figures import aggregate_metrics_by, aggregate_window_metrics
from tillroll.operators.orders import filter_valid_orders, filter_timestamped_orders
from tillroll.operators.timeline import (
    aggregate_time_slots,
    merge_intervals,
    with_latest_event,
)
from tillroll.session import materialize
from tillroll.sources.tables import SCHEMAS


def create_archive_df(spark, records):
    return spark.createDataFrame(records, SCHEMAS["order_archive"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_shortcuts, how):
    df = spark.range(900).selectExpr(
        "case when id < 400 then 0 when id >= 600 then id % 50 end as key", "id"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 7) as key", "id as value")
    assert rows_of(lookup.join_lookup(df, lookup_df, ["key"], how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, no_shortcuts):
    df = spark.range(3000).withColumn("key", col("id") % 1)
    joined_df = lookup.join_lookup(df, spark.range(5).toDF("key"), ["key"])
    assert (
        max(
            Counter(
                row[0] for row in joined_df.select(spark_partition_id()).collect()
            ).values()
        )
        < 1500
    )


def test_salted_lookup_evaluates_input_once_and_replicates_only_hot_keys(
    spark, no_shortcuts, setting
):
    setting("spark.sql.shuffle.partitions", 10)
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    df = (
        spark.range(1000)
        .selectExpr("if(id < 350, 0, id) as key", "id")
        .mapInArrow(count_rows, "key long, id long")
    )
    assert (
        lookup.join_lookup(df, spark.range(1000).toDF("key"), ["key"]).count()
        == row_count.value
        == 1000
    )
    assert [
        row._salts
        for row in lookup._find_hot_keys(df.groupBy("key").count(), ["key"]).collect()
    ] == [28]


def test_previous_row_is_found_across_range_partitions(spark, no_shortcuts):
    rows = [("hot", n) for n in range(200)] + [("a", 5), ("z", 1), ("z", 2)]
    random.Random(0).shuffle(rows)
    result_df = ordered.with_previous_row(
        spark.createDataFrame(rows, "key string, n int"), ["key"], ["n"]
    )
    adjacent_rows = pairwise([("", 0), *sorted(rows)])
    expected = [
        (*row, previous[1] if previous[0] == row[0] else None)
        for previous, row in adjacent_rows
    ]
    assert rows_of(result_df.select("key", "n", "previous.n")) == expected


def test_running_sums_accumulate_across_chunks(spark, no_shortcuts, monkeypatch):
    monkeypatch.setattr(ordered, "CHUNK_BITS", 2)
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), rng.randrange(-30, 30), rng.randrange(-5, 9))
        for _ in range(80)
    ]
    df = ordered.with_running_sums(
        spark.createDataFrame(rows, "key string, at long, n long"), ["key"], "at", ["n"]
    )
    assert rows_of(df.select("key", "at", "n_so_far", "n_overall")) == sorted(
        (
            key,
            ts,
            sum(n for k, t, n in rows if k == key and t <= ts),
            sum(n for k, _, n in rows if k == key),
        )
        for key, ts, _ in rows
    )


def test_ranks_follow_sort_order_across_partitions(spark, no_shortcuts):
    ranked_df = ordered.with_ranks(spark.range(99, -1, -1), ["id"], "number")
    assert len(ranked_df.inputFiles()) > 1
    assert rows_of(ranked_df) == [(n, n) for n in range(100)]


@pytest.mark.parametrize("tasks", [1, 3])
@pytest.mark.parametrize(
    "keys",
    [
        [],
        ["b", "b", "b", None, None, "é", "", "a", "a"],
        ["b", "a", "b", None, "a", None, "b", "b", "a"],
    ],
    ids=["empty", "whole runs", "broken runs"],
)
def test_run_based_ranks_match_stable_sort(spark, no_shortcuts, keys, tasks):
    rows = list(enumerate(keys))
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, tasks), "place long, key string"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1] or ""))
    ranked_df = ordered.with_ranks(df, ["key"], "rank", in_runs=True)
    assert rows_of(ranked_df) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows)
    )


@pytest.mark.parametrize("max_runs, broadcast", [(5, True), (4, False)])
def test_ranks_fall_back_from_broadcast_to_sort_above_max_runs(
    spark, monkeypatch, max_runs, broadcast
):
    monkeypatch.setattr(ordered, "MAX_RUNS", max_runs)
    df = spark.range(10, numPartitions=1).selectExpr("id", "-(id div 2) as key")
    ranked_df = ordered.with_ranks(df, ["key"], "rank", in_runs=True)
    assert [rank for *_, rank in rows_of(ranked_df)] == [8, 9, 6, 7, 4, 5, 2, 3, 0, 1]
    assert ("Broadcast" in physical_plan(ranked_df)) == broadcast


def test_materialized_rows_are_numbered_without_gaps_or_shuffle(spark, no_shortcuts):
    materialized_df = materialize(
        spark.range(100, numPartitions=7).filter("id not between 9 and 60")
    )
    numbered_df = ordered.with_row_numbers(materialized_df, "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(48))
    assert "Exchange" not in physical_plan(numbered_df)


def test_merge_intervals_splits_when_gap_exceeds_threshold(spark):
    events_df = spark.createDataFrame(
        [("k", n) for n in [-11, -1, 9, 9, 20, 21, 31, 42]], "key string, moment long"
    )
    merged_df = merge_intervals(
        aggregate_time_slots(events_df, ["key"], 10), ["key"], 10
    )
    assert rows_of(merged_df) == [("k", -11, 9), ("k", 20, 31), ("k", 42, 42)]


def test_merge_intervals_handles_nested_intervals(spark):
    intervals = [("k", 0, 100), ("k", 5, 6), ("k", 110, 111)]
    intervals_df = spark.createDataFrame(
        intervals, "key string, first_at int, last_at int"
    )
    assert rows_of(merge_intervals(intervals_df, ["key"], 10)) == [("k", 0, 111)]


def test_finds_latest_event_within_lookback_window(spark):
    rng = random.Random(0)
    events = [
        (rng.choice(["a", "b", None]), rng.randrange(-40, 40, 4), line)
        for line in range(30)
    ]
    probes = [
        (key, probe_ts) for key in ("a", "b", None) for probe_ts in range(-45, 50)
    ]
    result_df = with_latest_event(
        spark.createDataFrame(probes, "key string, moment long"),
        spark.createDataFrame(events, "key string, moment long, line long"),
        ["key"],
        7,
        "line",
    )
    assert sorted(map(repr, rows_of(result_df.drop("event")))) == sorted(
        map(repr, probes)
    )
    for key, probe_ts, event in result_df.collect():
        candidates = [
            (ts, line)
            for k, ts, line in events
            if key and k == key and 0 <= probe_ts - ts <= 7
        ]
        assert event == max(candidates, default=None)


def test_window_length_need_not_be_a_multiple_of_slide(spark):
    orders_df = filter_timestamped_orders(
        create_archive_df(spark, [record(0), record(299), record(420)])
    )
    assert rows_of(
        aggregate_window_metrics(orders_df, length=420, slide=300).select(
            "window_start", "total"
        )
    ) == [
        ("20240309235500", 1),
        ("20240310000000", 2),
        ("20240310000500", 1),
    ]


def test_sum_raises_on_64_bit_overflow(spark):
    orders_df = filter_valid_orders(
        create_archive_df(spark, [record(fee=str(2**63 - 1)), record(fee="1")])
    )
    with pytest.raises(ArithmeticException):
        aggregate_metrics_by(orders_df, "day").collect()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [f"c{n}" for n in range(150)]
    star = [f"h{n}" for n in range(100)]
    edges = [*pairwise(chain), *[("h0", node) for node in star], ("alone", "alone")]
    members = {}
    for node, label in components.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect():
        members.setdefault(label, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        ["alone"],
        sorted(chain),
        sorted(star),
    ]


def exact_pagerank(edges: dict[tuple[int, int], int], damping: float) -> np.ndarray:
    num_nodes = max(map(max, edges)) + 1
    transitions = np.zeros((num_nodes, num_nodes))
    for edge, weight in edges.items():
        transitions[edge] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


@pytest.mark.parametrize(
    "edges, damping",
    [
        pytest.param(
            {(0, n): n for n in range(1, 9)} | {(1, 0): 1, (1, 2): 3, (9, 1): 2},
            0.85,
            id="dead ends",
        ),
        pytest.param({(0, 1): 1, (1, 0): 1, (2, 0): 1, (3, 4): 1}, 0.5, id="trap"),
        pytest.param({(n, (n + 1) % 25): 1 for n in range(26)}, 0.6, id="long cycle"),
    ],
)
def test_page_rank_matches_exact_solution(spark, monkeypatch, edges, damping):
    monkeypatch.setattr(pagerank, "EDGES_PER_PART", 3)
    df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()],
        "src int, dst int, weight long",
    )
    ranks = rows_of(pagerank.page_rank(df, damping))
    assert (
        np.abs([score for _, score, _ in ranks] - exact_pagerank(edges, damping)).sum()
        < 1e-9
    )
    assert all(
        weight == sum(w for (_, dst), w in edges.items() if dst == node)
        for node, _, weight in ranks
    )


@pytest.mark.parametrize(
    "courses_per_tile, buyers_per_shard", [(8, 1000), (8, 60), (100, 60)]
)
def test_copurchase_ranks_do_not_depend_on_tile_or_shard_size(
    spark, monkeypatch, courses_per_tile, buyers_per_shard
):
    monkeypatch.setattr(copurchase, "COURSES_PER_TILE", courses_per_tile)
    monkeypatch.setattr(copurchase, "BUYERS_PER_SHARD", buyers_per_shard)
    monkeypatch.setattr(copurchase, "BUYERS_PER_PRODUCT", 7)
    rng = random.Random(0)
    catalogue = [*map(str, range(28)), "🎓", "～"]
    baskets = [
        catalogue,
        ["lonely"],
        *[rng.sample(catalogue, rng.randint(1, 7)) for _ in range(60)],
    ]
    records = [
        record(userid=str(user), courseid=course)
        for user, basket in enumerate(baskets)
        for course in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (course, other, pair_counts[course, other], rank)
        for course in catalogue
        for rank, other in enumerate(
            sorted(catalogue, key=lambda other: (-pair_counts[course, other], other))[
                :3
            ],
            1,
        )
    ]
    purchases = copurchase.Purchases(
        filter_valid_orders(create_archive_df(spark, records))
    )
    assert rows_of(copurchase.rank_copurchased_courses(purchases, 3)) == sorted(
        expected
    )
