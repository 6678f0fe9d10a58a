"""Test that results are unchanged when executor loss removes shuffle files and cached blocks."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from shelfwise.operators.wish_filter import count_matches
from shelfwise.plans import classification, collection, recommendation, segmentation
from shelfwise.sources.inputs import read_table
from tests.helpers import assert_same_rows, collect_sorted_rows


def lose_executor(spark):
    """Simulate executor loss by unregistering all shuffle outputs and dropping cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def lose_executor_before_each_action(spark, monkeypatch):
    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            lose_executor(spark)
            return action(*args, **kwargs)

        return wrapper

    for name in "collect", "count", "toArrow", "checkpoint":
        monkeypatch.setattr(
            DataFrame, name, with_executor_loss(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )


def filter_in_tiles(spark, data_dir):
    requests_df = read_table(spark, data_dir, "shopper_requests")
    return count_matches(
        requests_df, read_table(spark, data_dir, "labeled_products"), 80
    )


@pytest.mark.parametrize(
    "job",
    [
        collection.ingest_catalog,
        collection.resume_product_crawl,
        segmentation.segment_products_scaled,
        classification.soft_vote,
        recommendation.recommend_evenly,
        filter_in_tiles,
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, awkward_dir, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, awkward_dir))
    lose_executor_before_each_action(spark, monkeypatch)
    assert_same_rows(job(spark, awkward_dir), expected)
