"""Test generic operators against brute force on skewed data (one key has at least a third of the rows)."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, get_final_plan, rows_of
from tiffin.operators import running
from tiffin.operators.batching import assign_batch_numbers
from tiffin.operators.components import connected_components
from tiffin.operators.lookup import lookup_join
from tiffin.operators.medians import compute_group_stats
from tiffin.operators.ordered_joins import as_of_join, count_events_between
from tiffin.operators.pairs import find_frequent_pairs
from tiffin.operators.ranking import latest_per_key
from tiffin.session import create_local_df


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE coalescing so small inputs keep eight partitions and groups span several."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def random():
    return Random(7)


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", f"k{rng.randrange(12)}"])


def test_running_aggregates_carry_across_partitions(spark, random):
    keys = [random.choice([None, random_skewed_key(random), "hot"]) for _ in range(400)]
    rows = [
        (key, n, random.choice([None, random.randint(-9, 99)]))
        for n, key in enumerate(keys)
    ]
    result_df = running.add_running_aggregates(
        create_local_df(spark, rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        total=running.running_sum("value"),
        high=running.running_max("value"),
        low=running.running_min("value"),
    )

    def compute_expected(key, position):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        return (
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
        )

    assert_same_rows(
        result_df.collect(), [(*row, *compute_expected(*row[:2])) for row in rows]
    )


def test_medians_are_exact_for_odd_and_even_counts(spark, random):
    rows = [(random_skewed_key(random), random.randint(-20, 20)) for _ in range(300)]
    rows += [("one", 5), ("two", 1), ("two", 2), ("same", 3), ("same", 3)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(float(value))

    result_df = compute_group_stats(
        create_local_df(spark, rows, "key string, value int"), ["key"], "value"
    )

    expected = [(key, len(v), mean(v), median(v), max(v)) for key, v in groups.items()]
    assert_same_rows(
        rows_of(result_df, "key", "count", "mean", "median", "max"), expected
    )


def test_as_of_join_matches_latest_change_at_or_before_timestamp(spark, random):
    rows = [(n, random_skewed_key(random), random.randrange(30)) for n in range(200)]
    changes = [
        (random_skewed_key(random), random.randrange(5, 30), n) for n in range(60)
    ]

    result_df = as_of_join(
        create_local_df(spark, rows, "id int, key string, moment int"),
        create_local_df(spark, changes, "key string, moment int, value int"),
        ["key"],
        "moment",
    )

    def compute_expected(key, timestamp):
        prior_changes = [
            (ts, value) for k, ts, value in changes if k == key and ts <= timestamp
        ]
        return max(prior_changes)[1] if prior_changes else None

    assert_same_rows(
        result_df.collect(), [(*row, compute_expected(*row[1:])) for row in rows]
    )


def test_count_events_between_uses_inclusive_bounds(spark, random):
    rows = [(n, random_skewed_key(random), random.randrange(60)) for n in range(150)]
    events = [(random_skewed_key(random), random.randrange(60)) for _ in range(80)]

    result_df = count_events_between(
        create_local_df(spark, rows, "id int, key string, middle int"),
        create_local_df(spark, events, "key string, moment int"),
        ["key"],
        "moment",
        start=F.col("middle") - 2,
        end=F.col("middle") + 2,
    )

    def compute_expected(key, midpoint):
        in_range = [ts for k, ts in events if k == key and abs(ts - midpoint) <= 2]
        return len(in_range), min(in_range, default=None)

    assert_same_rows(
        result_df.collect(), [(*row, *compute_expected(*row[1:])) for row in rows]
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark, random):
    chain_nodes = random.sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges[:5],
        (2000, 2000),
    ]

    result_df = connected_components(create_local_df(spark, edges, "a int, b int"))

    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in (*range(1001, 1200), 1500)]
    assert rows_of(result_df) == expected


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_counts(spark, random, min_baskets):
    baskets = [random.sample(range(25), random.randint(1, 6)) for _ in range(70)]
    baskets += [range(60), range(10, 50)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    df = create_local_df(spark, rows, "basket int, item int")
    result_df = find_frequent_pairs(df, min_baskets, block_items=4)

    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert rows_of(result_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_frequent_pairs_counts_large_baskets_without_enumerating_their_pairs(spark):
    large_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    small_df = create_local_df(
        spark, [(2, 7), (2, 199_999)], "basket bigint, item bigint"
    )
    assert rows_of(find_frequent_pairs(large_df.union(small_df), 3)) == [
        (7, 199_999, 3)
    ]


@pytest.mark.parametrize(("size", "batches_per_block"), [(5, 3), (1, 8), (40, 32)])
def test_batch_numbers_match_sequential_reference(
    spark, random, size, batches_per_block
):
    position_counts = [
        (group, position, random.choice([1, 1, 1, 2, 3, 7, 60]))
        for group, length in (("long", 120), ("short", 2))
        for position in range(length)
    ]
    expected = []
    state = defaultdict(lambda: (1, 0, None))
    for group, position, count in position_counts:
        batch, batch_rows, prev_batch_end = state[group]
        expected.append((group, position, count, batch, prev_batch_end))
        is_full = batch_rows + count >= size
        state[group] = (
            (batch + 1, 0, position)
            if is_full
            else (batch, batch_rows + count, prev_batch_end)
        )

    df = create_local_df(
        spark, position_counts, "source string, position int, count bigint"
    )
    result_df = assign_batch_numbers(df, "source", "position", size, batches_per_block)

    assert_same_rows(result_df.collect(), expected)


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id AS version")
    latest_df = latest_per_key(df, ["key"], ["version"])

    _, pre_shuffle_plan = get_final_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert rows_of(latest_df) == [(0, 999), (1, 997), (2, 998)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    totals_df = (
        lookup_join(skewed_df, lookup_df, "key", how)
        .groupBy("key")
        .agg(F.sum(F.expr("id * count")))
    )

    assert "skew=true" in get_final_plan(totals_df)
