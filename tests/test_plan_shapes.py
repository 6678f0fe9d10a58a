"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from shelfwise import session
from shelfwise.operators.features import build_features
from shelfwise.plans import (
    collection,
    merchandising,
    preparation,
    recommendation,
    segmentation,
)


@pytest.fixture
def plan_at_scale(spark, capsys, monkeypatch):
    """Return a function that explains a DataFrame without auto-broadcast or small-input repartitioning."""
    monkeypatch.setattr(session, "MIN_BYTES_PER_CORE", 0)

    def explain(df):
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with session.configured(
            spark, settings | {"spark.sql.maxMetadataStringLength": "999"}
        ):
            df.select("*").explain()
        return capsys.readouterr().out

    return explain


def test_build_features_shuffles_once_per_table(spark, shop_dir, plan_at_scale):
    plan = plan_at_scale(
        build_features(*preparation.read_listings_and_answers(spark, shop_dir))
    )
    assert plan.count("Exchange") == 2
    assert "ReadSchema: struct<pdt_id:string,price:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        collection.extract_products,
        collection.extract_reviews,
        collection.zip_by_position,
    ],
)
def test_pages_are_parsed_once_and_never_shuffled(spark, shop_dir, plan_at_scale, job):
    plan = plan_at_scale(job(spark, shop_dir))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        preparation.join_reviews,
        merchandising.price_history,
        merchandising.brand_scorecard,
        segmentation.cluster_assign,
        segmentation.segment_silhouette,
        recommendation.closest_products,
        recommendation.preference_filter_counts,
        recommendation.recommend_evenly,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_udf(
    spark, shop_dir, plan_at_scale, job
):
    plan = plan_at_scale(job(spark, shop_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, shop_dir, plan_at_scale):
    plan = plan_at_scale(merchandising.segment_best_sellers(spark, shop_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_temporary_settings_are_restored(spark):
    config_keys = "spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold"
    with session.configured(spark, dict.fromkeys(config_keys, "3")):
        assert [spark.conf.get(key) for key in config_keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]
