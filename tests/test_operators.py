"""Test the generic operators against brute-force reference implementations."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, create_df, records
from tunelift.operators import ordered
from tunelift.operators.components import connected_components
from tunelift.operators.edit_distance import edit_distance_join
from tunelift.operators.joins import asof_join, lookup
from tunelift.operators.linear_systems import solve_symmetric
from tunelift.operators.percentiles import percentile, ranked_histogram
from tunelift.operators.shared_items import count_shared_items
from tunelift.session import session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share one key. Keys and values may be null."""
    rng = random.Random(0)
    keys = ["hot"] * 8 + [None, None, "a", "b", "c", "x", "y", "z"]
    rows = [
        (rng.choice(keys), i, rng.choice([None, *range(-5, 40)])) for i in range(1500)
    ]
    return create_df(
        spark, "key string, at int, value bigint", rng.sample(rows, len(rows))
    )


def test_running_aggregates_match_window_functions(skewed):
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggs = {
        "spent": ordered.sum_before("value"),
        "peak": ordered.max_before("value"),
        "total": ordered.sum_overall("value"),
    }
    window_cols = {
        "spent": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        "peak": F.max("value").over(preceding_window),
        "total": F.sum("value").over(key_window),
    }
    assert_same_rows(
        ordered.with_running_aggregates(skewed, ["key"], ["at"], **aggs),
        skewed.withColumns(window_cols),
    )


def test_previous_and_trailing_values_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("at")
    expected_previous = skewed.withColumn("found", F.lag("value").over(window))
    assert_same_rows(
        ordered.with_previous(skewed, ["key"], ["at"], "value", "found"),
        expected_previous,
    )
    expected_trailing = skewed.withColumn(
        "found", F.collect_list("value").over(window.rowsBetween(-3, -1))
    )
    assert_same_rows(
        ordered.with_trailing(skewed, ["key"], ["at"], "value", 3, "found"),
        expected_trailing,
    )


def test_row_index_distributes_single_group_across_partitions(skewed):
    indexed = (
        ordered.with_row_index(skewed, [], ["at"], "index")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (indexed["index"] == indexed["at"]).all()
    assert indexed["task"].nunique() >= 4


def test_percentiles_match_numpy(skewed):
    quantiles = [0, 0.5, 0.95, 1]
    histogram = ranked_histogram(skewed.fillna("none"), ["key"], "value")
    actual = histogram.groupBy("key").agg(
        F.array(*(percentile("value", q) for q in quantiles)).alias("values")
    )
    values = skewed.fillna("none").dropna().toPandas().groupby("key")["value"]
    for row in records(actual):
        assert row["values"] == pytest.approx(
            np.quantile(values.get_group(row["key"]), quantiles)
        )


def test_asof_join_selects_latest_version_at_or_before_timestamp(spark):
    facts = create_df(
        spark,
        "id int, key string, at int",
        [
            (1, "a", 4),
            (2, "a", 5),
            (3, "a", 99),
            (4, None, 9),
            (5, "b", 9),
            (6, "a", None),
        ],
    )
    versions = create_df(
        spark,
        "key string, since int, turn int, fact string",
        [("a", 5, 1, "x"), ("a", 5, 2, None), ("a", 7, 0, "y"), (None, 0, 0, "z")],
    )
    joined = asof_join(
        facts, versions, ["key"], at="at", since="since", tie_break=["turn"]
    )
    actual = {row["id"]: (row["turn"], row["fact"]) for row in records(joined)}
    assert actual == {2: (2, None), 3: (0, "y")} | dict.fromkeys(
        [1, 4, 5, 6], (None, None)
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 1000, 0) AS key", "id"
    )
    totals = facts.groupBy("key").agg(F.count("*").alias("n"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, low_skew_thresholds):
        shares = (
            lookup(facts, totals, ["key"])
            .groupBy("key")
            .agg(F.sum(1 / F.col("n")), F.max("id"))
        )
        assert [row[1] for row in shares.collect()] == pytest.approx([1] * 1000)
        assert "skew=true" in shares._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    actual = sorted(
        map(
            tuple,
            connected_components(create_df(spark, "a int, b int", edges)).collect(),
        )
    )
    assert actual == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_solve_symmetric_matches_numpy(spark):
    rng = np.random.default_rng(0)
    matrix = np.triu(rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.1), 1)
    matrix += matrix.T
    off_diagonal = [
        (int(row), int(column), matrix[row, column])
        for row, column in zip(*matrix.nonzero())
    ]
    diagonal = 2 * np.abs(matrix).sum(axis=1) + 1
    target = rng.normal(size=30)
    actual = solve_symmetric(
        create_df(
            spark,
            "node int, diagonal double, target double",
            zip(range(30), diagonal, target),
        ),
        create_df(spark, "node int, neighbour int, weight double", off_diagonal),
    )
    expected = np.linalg.solve(matrix + np.diag(diagonal), target)
    assert [
        row["solution"] for row in actual.orderBy("node").collect()
    ] == pytest.approx(expected, abs=1e-7)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_edit_distance_join_matches_brute_force(spark, crowd):
    rng = random.Random(crowd)

    def generate_texts() -> set[str]:
        return {
            "".join(rng.choices("abé🎵", k=rng.randrange(7)))
            + rng.choice(["", " - Remix"])
            for _ in range(120)
        }

    probes = generate_texts()
    targets = generate_texts()
    joined = edit_distance_join(
        *(create_df(spark, "text string", zip(side)) for side in (probes, targets)),
        2,
        crowd,
    )
    distances = (
        (probe, target, edit_distance(probe, target))
        for probe, target in product(probes, targets)
    )
    assert sorted(map(tuple, joined.collect())) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_count_shared_items_matches_brute_force(spark):
    rng = random.Random(0)
    days = {
        member: {item: rng.randrange(3) for item in rng.sample(range(90), 30)}
        for member in ("B", "a", "É", "")
    }
    days["alone"] = {1000: 0}
    rows = [
        (item, member, day)
        for member, items in days.items()
        for item, day in items.items()
    ]
    actual = count_shared_items(
        create_df(spark, "item int, member string, day int", rows),
        "item",
        "member",
        "day",
    )
    day_diffs = {
        (a, b): [days[a][item] - days[b][item] for item in days[a] if item in days[b]]
        for a, b in combinations(sorted(days), 2)
    }
    expected = [
        (*pair, len(diffs), sum(d < 0 for d in diffs), sum(d > 0 for d in diffs))
        for pair, diffs in day_diffs.items()
        if diffs
    ]
    assert sorted(map(tuple, actual.collect())) == expected
