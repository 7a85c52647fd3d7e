import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterlake.operators.joins import BROADCAST_BYTES_CONF, fits_broadcast, join_lookup
from meterlake.operators.ordering import with_row_number, with_running_total
from meterlake.runtime import settings_unless_set
from meterlake.schemas import BIGINT, build_schema
from tests.support import assert_rows_equal, make_df

ROW_SCHEMA = build_schema({"group": BIGINT, "position": BIGINT, "amount": BIGINT})


def make_skewed_rows(count=600):
    """Generate skewed rows: about two thirds share one group key, and some have a null key."""
    rng = random.Random(1)
    groups = [5] * 12 + [None, 1, 2, 7, 8, 9]
    return [
        {
            "group": rng.choice(groups),
            "position": position,
            "amount": rng.randrange(-3, 9),
        }
        for position in rng.sample(range(10**6), count)
    ]


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    input_rows = make_skewed_rows()
    totals = Counter()
    running_totals = defaultdict(int)
    expected = []
    for row in input_rows:
        totals[row["group"]] += row["amount"]
    for row in sorted(input_rows, key=lambda row: row["position"]):
        running_totals[row["group"]] += row["amount"]
        expected.append(
            (*row.values(), running_totals[row["group"]], totals[row["group"]])
        )

    result_df = with_running_total(
        make_df(spark, input_rows, ROW_SCHEMA), F.col("amount"), ["position"], ["group"]
    )
    assert_rows_equal(result_df, expected)


def test_global_row_numbers_are_consecutive(spark, many_partitions):
    input_rows = make_skewed_rows()
    result_df = with_row_number(
        make_df(spark, input_rows, ROW_SCHEMA), "number", ["position"]
    )
    positions = sorted(row["position"] for row in input_rows)
    assert_rows_equal(
        result_df.select("position", "number"),
        zip(positions, range(1, len(input_rows) + 1)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 != 1, F.col("id") % 100
    )
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(60).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(salted_df, skewed_df.join(lookup_df, ["key"], how).collect())


def test_hot_key_is_spread_across_partitions(spark, many_partitions, no_broadcast):
    skewed_df = spark.range(30_000).withColumn("key", F.col("id") % 2 * F.col("id"))
    lookup_df = spark.range(30_000).select(F.col("id").alias("key"))
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    hot_key_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0))
        .collect()
    )
    assert max(count for _, count in hot_key_counts) < 15_000 * 0.8


def test_lookup_with_few_wide_rows_is_not_broadcast(spark):
    narrow_df = spark.range(100)
    wide_df = narrow_df.withColumn("nested", F.struct(F.repeat(F.lit("x"), 1000)))
    with settings_unless_set(spark, {BROADCAST_BYTES_CONF: "10000"}):
        assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
