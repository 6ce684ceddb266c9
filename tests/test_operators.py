"""Test skew-resistant operators against naive implementations, on small- and large-input plans."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import collect_sorted_rows
from wardline.operators import graphs, scans, sizing
from wardline.operators.graphs import connected_components, page_rank
from wardline.operators.lookups import (
    lookup_join,
    prefilter_for_join,
    with_group_totals,
)
from wardline.operators.ranks import exact_quantiles, with_global_rank
from wardline.session import scoped_settings


@pytest.fixture(scope="module")
def skewed():
    """Return (key, time, value) rows with duplicates; a third have the hot key, a third null."""
    rng = random.Random(1)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(900)]
    times = [
        rng.choice([None, 7, rng.randrange(300), rng.randrange(300)]) for _ in keys
    ]
    return [
        (key, time, time and time * 37 % 11 or None) for key, time in zip(keys, times)
    ]


@pytest.fixture(scope="module")
def table(spark, skewed):
    return sizing.materialize(
        spark.createDataFrame(skewed, "key string, time int, value int")
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1])):
        groups[row[0]].append(row)
    return groups


def test_scan_computes_ordered_window_functions_per_key(table, skewed, either_plan):
    expected = []
    for group in group_by_key(skewed).values():
        values = [value for *_, value in group]
        for index, row in enumerate(group):
            preceding = [value for value in values[:index] if value is not None]
            lag_lead = [None, *values][index], [*values, None][index + 1]
            expected.append(
                (*row, *lag_lead, index, sum(preceding), max(preceding, default=None))
            )

    scan_specs = {
        "previous": scans.previous("value"),
        "following": scans.lead("value"),
        "count": scans.count_before(),
        "sum": scans.sum_before("value"),
        "max": scans.max_before("value"),
    }
    assert Counter(
        collect_sorted_rows(scans.scan(table, ["key"], ["time"], scan_specs))
    ) == Counter(expected)


@pytest.mark.parametrize("null_is_key", [False, True])
def test_lookup_join_returns_each_left_row_once(
    spark, table, skewed, either_plan, null_is_key
):
    names = {"hot": "H", None: "N", "k1": "one", "unused": "U"}
    lookup_df = sizing.materialize(
        spark.createDataFrame(names.items(), "key string, n string")
    )
    joined_df = lookup_join(table, lookup_df, ["key"], null_is_key=null_is_key)
    expected = [
        (*row, names.get(row[0]) if row[0] or null_is_key else None) for row in skewed
    ]
    assert Counter(collect_sorted_rows(joined_df)) == Counter(expected)


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, table):
    keys_df = sizing.materialize(
        spark.createDataFrame([("k1",), ("k1",), (None,)], "key string")
    )
    with scoped_settings(spark, {sizing.SMALL_INPUT_BYTES: "-1"}):
        assert collect_sorted_rows(
            prefilter_for_join(table, keys_df, ["key"])
        ) == collect_sorted_rows(table.filter("key = 'k1'"))
        with scoped_settings(spark, {sizing.BROADCAST_BYTES: "-1"}):
            assert prefilter_for_join(table, keys_df, ["key"]) is table


def test_group_totals_are_added_to_every_row(table, skewed, either_plan):
    group_sizes = Counter(key for key, *_ in skewed)
    totals_df = with_group_totals(table, ["key"], {"size": F.count("*")})
    totals_df = with_group_totals(totals_df, [], {"all": F.count("*")})
    expected = [(*row, group_sizes[row[0]], len(skewed)) for row in skewed]
    assert Counter(collect_sorted_rows(totals_df)) == Counter(expected)


def test_tied_rows_share_rank_and_cumulative_sum(table, skewed, either_plan):
    times = [time for _, time, _ in skewed if time is not None]
    expected = [
        (
            time,
            1 + sum(other > time for other in times),
            sum(t for t in times if t >= time),
        )
        for time in sorted(times)
    ]
    ranked_df = with_global_rank(table.select("time").dropna(), "time")
    assert collect_sorted_rows(ranked_df, "time", "rank", "cumulative") == expected


def test_exact_quantiles_use_nearest_rank(table, skewed, either_plan):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    groups = group_by_key(row for row in skewed if row[1] is not None)
    expected = {
        (
            key,
            *[
                group[ceil(quantile * len(group)) - 1][1]
                for quantile in quantiles.values()
            ],
        )
        for key, group in groups.items()
    }
    histogram = table.dropna(subset="time").groupBy("key", "time").count()
    assert (
        set(collect_sorted_rows(exact_quantiles(histogram, ["key"], "time", quantiles)))
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, either_plan):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
        (7, 7),
        (901, 900),
    ]
    graph = sizing.materialize(spark.createDataFrame(edges, "a int, b int"))
    components = connected_components(graph)
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([500, *range(100, 300)], 100)
    assert collect_sorted_rows(components) == sorted(
        (expected | {900: 900, 901: 900}).items()
    )


WEIGHTED_EDGES = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (1, 3, 2), (2, 3, 5)]


def build_transition_matrix(node_count):
    weights = np.zeros((node_count, node_count))
    for source, target, weight in WEIGHTED_EDGES:
        weights[source, target] = weight
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)


def test_page_rank_matches_closed_form_solution(spark):
    edges = spark.createDataFrame(
        WEIGHTED_EDGES, "source long, target long, weight long"
    )
    ranks = collect_sorted_rows(
        page_rank(spark.range(5).toDF("node"), edges, damping=0.3, tolerance=1e-8)
    )
    transitions = np.where(
        build_transition_matrix(5).any(axis=1, keepdims=True),
        build_transition_matrix(5),
        1 / 5,
    )
    expected = np.linalg.solve(np.eye(5) - 0.3 * transitions.T, np.full(5, 0.7 / 5))
    assert [score for _, score in ranks] == pytest.approx(expected, abs=1e-9)


def test_personalized_page_rank_handles_split_adjacency_lists(spark, monkeypatch):
    monkeypatch.setattr(graphs, "TARGETS_PER_PART", 1)
    edges = spark.createDataFrame(
        WEIGHTED_EDGES, "source long, target long, weight long"
    )
    restarts = spark.createDataFrame([(1, 0.5)], "node long, score double")
    expected = restart_vector = np.array([0, 0.5, 0, 0])
    for _ in range(7):
        expected = restart_vector + 0.5 * expected @ build_transition_matrix(4)
    scores = collect_sorted_rows(
        graphs.personalized_page_rank(
            graphs.build_adjacency_list(edges), restarts, damping=0.5, steps=7
        )
    )
    assert [score for _, score in scores] == pytest.approx(expected)


@pytest.mark.parametrize("operator", ["scan", "lookup", "group totals"])
def test_hot_key_is_split_across_partitions(spark, operator):
    row_count = 60_000
    keys_df = spark.range(row_count, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    settings = {
        sizing.SMALL_INPUT_BYTES: "-1",
        sizing.BROADCAST_BYTES: "-1",
        sizing.MIN_TASK_ROWS: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, settings):
        df = sizing.materialize(keys_df)
        lookup_df = spark.range(row_count).selectExpr("id key", "id new")
        result = {
            "scan": lambda: scans.scan(
                df, ["key"], ["id"], {"new": scans.previous("id")}
            ),
            "lookup": lambda: lookup_join(df, lookup_df, ["key"]),
            "group totals": lambda: with_group_totals(
                df, ["key"], {"new": F.max("id")}
            ),
        }[operator]()
        stats = (
            result.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("new"))
            .collect()
        )
    partition_sizes = [count for _, count, _ in stats]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < row_count / 4
