"""Skew handling redistributes hot keys across partitions without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from daybook.operators.history import with_history
from daybook.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from daybook.operators.joins import (
    grid,
    repeated_join,
    salted_join,
    make_salted_join,
    prefilter_by_keys,
    tiled_join,
)
from daybook.operators.ranking import lower_median
from daybook.session import setting, create_small_df
from tests.support import to_multiset, get_physical_plan, rows

SCHEMA = "key string, time int, mark string"


def generate_skewed_rows(seed: int, copies: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 3 + list("abcdef")
    random_rows = [
        (
            rng.choice(keys),
            rng.choice([None, *range(300)]),
            rng.choice([None] * 20 + ["x", "y"]),
        )
        for _ in range(3000)
    ]
    return random_rows + [("hot", 150, "z")] * copies + [(None, 7, None)] * copies


def compute_expected_history(input_rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        input_rows, key=lambda row: [(value is not None, value) for value in row]
    )
    expected = []
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        last_time = last_mark = None
        for seq, (key, time, mark) in enumerate(group, start=1):
            expected.append((key, time, mark, seq, last_time, last_mark))
            last_time = last_time if time is None else time
            last_mark = mark or last_mark
    return expected


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.fixture
def fixed_tasks(spark, no_broadcasts):
    """Simulate a large input with many shuffle partitions and AQE coalescing disabled."""
    with (
        setting(spark, MIN_SLICE_ROWS_SETTING, 100),
        setting(spark, "spark.sql.shuffle.partitions", 32),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


@pytest.mark.parametrize("copies", [0, 1500])
@pytest.mark.parametrize("slice_rows", [1, 400, 10**6])
def test_history_matches_reference_implementation(spark, slice_rows, copies):
    input_rows = generate_skewed_rows(slice_rows, copies)
    with setting(spark, MIN_SLICE_ROWS_SETTING, slice_rows):
        history_df = with_history(
            create_small_df(spark, SCHEMA, input_rows),
            ["key"],
            ["time", "mark"],
            last_time=col("time"),
            last_mark=col("mark"),
        )
    assert to_multiset(history_df) == to_multiset(compute_expected_history(input_rows))


@pytest.mark.parametrize(
    "time", ["id", "if(id % 2 = 0, 0, id)"], ids=["distinct", "copies"]
)
def test_history_distributes_hot_key_across_partitions(spark, fixed_tasks, time):
    df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", f"{time} AS time"
    )
    assert max_partition_fraction(with_history(df, ["key"], ["time"])) < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_salted_join_matches_unsalted_join(spark, fixed_tasks, how):
    df = create_small_df(spark, SCHEMA, generate_skewed_rows(0, copies=500)).withColumn(
        "is_row", lit(True)
    )
    labels = [("hot", 1), ("a", 2), ("z", 3), (None, 4)]
    lookup_df = create_small_df(spark, "key string, label int", labels)

    def summarize(joined_df):
        group_cols = [name for name in ("key", "label") if name in joined_df.columns]
        return to_multiset(
            joined_df.groupBy(*group_cols).agg(
                count("is_row"), F.sum("time"), count("mark")
            )
        )

    salted_df = salted_join(df, lookup_df, ["key"], how)
    assert summarize(salted_df) == summarize(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, fixed_tasks):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = df.groupBy("key").count()
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(salted_join(df, lookup_df, ["key"])) < 0.12


def test_make_salted_join_uses_hot_keys_from_source(spark, fixed_tasks):
    source_df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    subset_df = source_df.filter("id % 3 > 0")
    lookup_df = source_df.groupBy("key").count()
    joined_df = make_salted_join(source_df)(subset_df, lookup_df, ["key"])
    assert to_multiset(joined_df) == to_multiset(subset_df.join(lookup_df, "key"))
    assert max_partition_fraction(joined_df) < 0.12


def test_salted_join_distributes_rows_differing_only_in_map_field(spark, fixed_tasks):
    ids_df = spark.range(40_000, numPartitions=2)
    df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "struct(map('id', id)) AS tags"
    )
    assert (
        max_partition_fraction(salted_join(df, df.groupBy("key").count(), ["key"]))
        < 0.12
    )


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df, keys_df = spark.range(1000), spark.range(3)
    assert sorted(rows(prefilter_by_keys(df, keys_df, ["id"]))) == [(0,), (1,), (2,)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert prefilter_by_keys(df, keys_df, ["id"]) is df


def test_repeated_join_shuffles_only_the_lookup(spark, fixed_tasks):
    df = spark.range(4000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    with repeated_join(df, ["key"]) as join:
        for num_keys in (10, 3000):
            lookup_df = spark.range(num_keys).selectExpr("id AS key", "-id AS label")
            assert to_multiset(join(lookup_df)) == to_multiset(
                df.join(lookup_df, "key")
            )
        plan_above_cache = get_physical_plan(join(lookup_df)).partition(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )


def test_tiled_join_distributes_hot_key_matches_across_partitions(spark, fixed_tasks):
    left_df = spark.range(200).selectExpr("id < 190 AS key", "id AS a")
    left_df = left_df.withColumn(
        "grid", grid(expr("if(key, 9, 1)"), expr("if(key, 16, 1)"))
    )
    right_df = left_df.withColumnRenamed("a", "b")
    tiled_df = tiled_join(left_df, right_df, ["key"])
    assert to_multiset(tiled_df) == to_multiset(
        left_df.join(right_df, ["key", "grid"]).drop("grid")
    )
    assert max_partition_fraction(tiled_df) < 0.12


def test_lower_median_across_value_buckets(spark):
    rng = random.Random(0)
    histogram = [
        (group, value, rng.randint(1, 4))
        for group, size in enumerate((1, 2, 3, 50, 51))
        for value in rng.sample(range(-(2**23), 2**25), size)
    ]
    expected = {}
    for group, entries in groupby(histogram, key=lambda entry: entry[0]):
        values = sorted(value for _, value, weight in entries for _ in range(weight))
        expected[group] = values[(len(values) - 1) // 2]
    rows_with_nulls = [*histogram, (0, None, 9), (9, None, 1)]
    df = create_small_df(spark, "g int, value bigint, n bigint", rows_with_nulls)
    assert dict(rows(lower_median(df, ["g"], "value", "n"))) == expected
