"""Tests that skew handling, ranking and percentiles match reference results without a single-task bottleneck."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewlens.operators.percentiles import exact_percentiles
from crewlens.operators.ranking import get_latest_per_key, number_rows, top_n
from crewlens.operators.skew import CHUNK_COLUMN, HotKeys, Lookup, salted_join
from crewlens.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
    collect_sorted,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    id_col = F.col("id")
    return spark.range(0, 30_000, numPartitions=20).select(
        F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col).alias("key"), id_col
    )


def test_hot_keys_are_detected_and_split_into_ordered_chunks(spark, skewed):
    assert not HotKeys.find(skewed, ["key"])
    with settings(spark, {HOT_KEY_ROWS_CONF: "2000"}):
        hot_keys = HotKeys.find(skewed, ["key"])
    assert collect_sorted(
        skewed.filter(hot_keys.is_hot()).select("key").distinct()
    ) == [(0,), (None,)]

    chunked_df = hot_keys.cut(skewed, [F.col("id")]).filter("key = 0")
    chunk_stats = collect_sorted(
        chunked_df.groupBy(CHUNK_COLUMN).agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert all(prev[2] < curr[1] for prev, curr in zip(chunk_stats, chunk_stats[1:]))
    assert sum(size for *_, size in chunk_stats) == 10_000
    assert max(size for *_, size in chunk_stats) <= 2000
    assert (
        hot_keys.salt(skewed)
        .groupBy("key", CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 2000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_df(
        spark, "key long, floor long", [(0, 10), (0, 20_000), (2, 0), (None, 0)]
    )
    above_floor = F.col("id") > F.col("floor")
    with settings(spark, {HOT_KEY_ROWS_CONF: "2000"}):
        assert_same_rows(
            salted_join(skewed, right_df, ["key"], how),
            skewed.join(right_df, "key", how),
        )
        expected_df = skewed.join(
            right_df.toDF("k", "floor"), (F.col("key") == F.col("k")) & above_floor, how
        ).drop("k")
        assert_same_rows(
            salted_join(skewed, right_df, ["key"], how, where=above_floor), expected_df
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    lookup = Lookup.measure(
        create_df(spark, "key long, name string", [(0, "x" * 1000)])
    )
    for threshold, expect_broadcast in [("2000", True), ("1000", False)]:
        with settings(
            spark,
            {
                BROADCAST_BYTES_CONF: threshold,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            assert (
                "Broadcast" in get_physical_plan(lookup.join(skewed, ["key"]))
            ) == expect_broadcast


def test_row_numbers_are_consecutive_across_partitions(spark, any_scale):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), rng.randrange(30), n) for n in range(500)]
    df = create_df(spark, "side string, value int, n int", rows)

    ungrouped = number_rows(df, "rank", [F.desc("value"), "n"])
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert collect_sorted(ungrouped.rows) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    )
    assert "SinglePartition" not in get_physical_plan(ungrouped.rows)

    grouped = number_rows(df, "rank", ["value", "n"], within="side")
    assert grouped.group_sizes == Counter(side for side, _, _ in rows)
    assert [row[-1] for row in collect_sorted(grouped.rows)] == [
        n + 1 for side in "ab" for n in range(grouped.group_sizes[side])
    ]

    unordered = number_rows(df.repartition(7, "value").filter("value > 26"), "rank")
    assert sorted(row[-1] for row in collect_sorted(unordered.rows)) == list(
        range(1, unordered.count + 1)
    )


def test_top_n_and_latest_per_key(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), ("b", None, "z")]
    df = create_df(spark, "key string, at int, note string", rows)
    assert collect_sorted(get_latest_per_key(df, ["key"], "at")) == [
        ("a", 2, None),
        ("b", None, "z"),
    ]
    assert collect_sorted(top_n(df, 2, F.desc("at"))) == [
        (1, "a", 2, None),
        (2, "a", 1, "x"),
    ]


def test_percentiles_match_stdlib(spark, any_scale):
    rng = random.Random(4)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**11) for _ in range(1500)],
        "narrow": [5_000_000 + rng.randrange(40_000) for _ in range(998)],
        "tied": [rng.choice([0, 0, 0, 100]) for _ in range(200)],
        "few": [1000, 2000, 3000, 4500],
    }
    amounts = {
        name: [Decimal(cents) / 100 for cents in values]
        for name, values in groups.items()
    }
    rows = [(name, amount) for name, values in amounts.items() for amount in values]
    rows += [
        ("few", None),
        ("unpaid", None),
        (None, Decimal(1)),
        ("single", Decimal(7)),
    ]
    quartiles = {"low": 0.25, "mid": 0.5, "high": 0.75}
    actual_df = exact_percentiles(
        create_df(spark, "name string, amount decimal(12,2)", rows),
        "name",
        "amount",
        quartiles,
    )
    expected = [
        (name, len(values), *statistics.quantiles(values, method="inclusive"))
        for name, values in amounts.items()
    ]
    assert collect_sorted(actual_df) == sorted([*expected, ("single", 1, 7, 7, 7)])


def test_salted_join_matches_keys_of_different_integer_types(spark, any_scale):
    df = spark.range(0, 200, 1, 4).selectExpr("id", "0L AS key")
    assert (
        salted_join(df, spark.range(1).selectExpr("int(id) AS key"), ["key"]).count()
        == 200
    )


def test_frequency_weighted_percentiles_match_row_level_percentiles(spark, any_scale):
    df = spark.range(500).selectExpr(
        "id % 3 AS name", "nullif(id * id % 37, 4) * 1.5 AS amount"
    )
    counts_df = df.groupBy("name", "amount").count()
    quantiles = {"low": 0.25, "mid": 0.5}
    expected = collect_sorted(exact_percentiles(df, "name", "amount", quantiles))
    assert (
        collect_sorted(
            exact_percentiles(counts_df, "name", "amount", quantiles, times="count")
        )
        == expected
    )
