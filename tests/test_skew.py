"""Test that salted joins and distributed row numbering give correct results while avoiding skew."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.numbering import number_within_segments, add_running_offset
from shelfwise.operators.skew import SALT_COLUMN, lookup_join, salt_both_sides
from tests.helpers import assert_same_rows, collect_sorted_rows


def make_skewed_frame(spark, n_rows, hot_key):
    """Build a DataFrame with the hot key in a third of its rows and a null key in a few."""
    key_expr = (
        f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 50 > 1 THEN id % 200 END AS k"
    )
    return spark.range(n_rows).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_frame(spark, 3_000, 1)
    lookup_df = spark.range(150).selectExpr("id % 120 AS k", "id AS partner")
    joined_df = lookup_join(skewed_df, lookup_df, ["k"], ["id"], how, rows_per_lane=100)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))


def test_hot_keys_on_either_side_are_spread_across_salt_buckets(spark):
    left_df = make_skewed_frame(spark, 3_000, 1).drop("id")
    right_df = make_skewed_frame(spark, 1_500, 2).union(spark.sql("SELECT 1, 0"))
    salted_left_df, salted_right_df = salt_both_sides(
        left_df, right_df, ["k"], rows_per_lane=100
    )
    joined_df = salted_left_df.join(salted_right_df, ["k", SALT_COLUMN])
    assert_same_rows(joined_df.drop(SALT_COLUMN), left_df.join(right_df, "k"))
    for key in 1, 2:
        bucket_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.where(f"k = {key}").groupBy(SALT_COLUMN).count()
            )
        ]
        assert max(bucket_sizes) < sum(bucket_sizes) / 4


def test_running_offset_is_exclusive_cumulative_sum(spark):
    df = make_skewed_frame(spark, 2_000, 1).fillna(0)
    offsets = add_running_offset(df, ["k", "id"], F.col("id") % 4, "before").toPandas()
    ordered = offsets.sort_values(["k", "id"])
    assert (ordered["before"] == (ordered["id"] % 4).cumsum() - ordered["id"] % 4).all()


def test_segment_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(2_000).selectExpr("id", "int(least(id % 9, 2)) AS cluster")
    numbered_df = number_within_segments(df, "id", "seed", "nth")
    for _, group in numbered_df.toPandas().groupby("cluster"):
        assert sorted(group["nth"]) == list(range(len(group)))
    assert_same_rows(
        number_within_segments(df.repartition(3), "id", "seed", "nth"), numbered_df
    )
