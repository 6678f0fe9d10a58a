"""Tests that shards are balanced, co-locate similar rows and have contiguous slot numbers."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import queries
from shelfwise.llm.sharding import assign_shards, fit_kd_tree, write_shards
from tests.helpers import assert_same_rows


def assert_contiguous_slots(sharded_pdf):
    assert sorted(sharded_pdf["shard"].unique()) == list(
        range(sharded_pdf["shard"].nunique())
    )
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    df = spark.range(4_096).selectExpr("id AS doc_id", "id % 64 AS x", "id DIV 64 AS y")
    df = df.withColumn("bytes", F.expr("IF(x < 16, 30, 10)"))
    tree = fit_kd_tree(df, ["x", "y"], F.col("bytes"), target_bytes=16_000)
    write_shards(assign_shards(df, tree), f"{tmp_path}/shards")
    sharded_pdf = pd.read_parquet(tmp_path / "shards").astype({"shard": int})
    assert (
        sharded_pdf["shard"] == 2 * (sharded_pdf["x"] >= 16) + (sharded_pdf["y"] >= 32)
    ).all()
    assert_contiguous_slots(sharded_pdf)
    resharded_df = assign_shards(df.repartition(3), tree)
    assert_same_rows(
        resharded_df, sharded_pdf[resharded_df.columns].itertuples(index=False)
    )


def test_splits_hot_key_and_assigns_edge_case_values(spark):
    df = spark.range(6_000).selectExpr(
        "nullif(id, 5) AS doc_id",
        "IF(id % 3 = 0, NULL, 'hot') AS source",
        "get(array(double('nan'), double('inf'), NULL, -1e308, 2), int(id % 500)) AS score",
        "date_add(DATE '2025-01-01', int(id % 2)) AS day",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN -4 ELSE id % 50 END AS bytes",
    )
    tree = fit_kd_tree(
        df, ["source", "score", "day"], F.col("bytes"), target_bytes=20_000
    )
    sharded_pdf = assign_shards(df, tree).toPandas()
    shard_sizes = (
        sharded_pdf["bytes"].fillna(1).clip(lower=1).groupby(sharded_pdf["shard"]).sum()
    )
    assert (
        len(shard_sizes) == 8
        and shard_sizes.max() <= 20_000
        and np.ptp(shard_sizes) <= 100
    )
    assert_contiguous_slots(sharded_pdf)


def test_splitting_stops_at_oversized_or_duplicate_rows(spark):
    df = spark.sql(
        "FROM VALUES (1, 900), (2, 60), (2, 60), (2, 60), (3, 5) AS t(doc_id, bytes)"
    )
    sharded_pdf = assign_shards(
        df, fit_kd_tree(df, ["bytes"], F.col("bytes"), 100)
    ).toPandas()
    assert sorted(zip(sharded_pdf["shard"], sharded_pdf["doc_id"])) == [
        (0, 3),
        *[(1, 2)] * 3,
        (2, 1),
    ]
    assert_contiguous_slots(sharded_pdf)


def test_rejects_non_power_of_two_max_shards(spark):
    with pytest.raises(ValueError, match="power of two"):
        fit_kd_tree(spark.range(1), ["id"], F.lit(1), max_shards=12)


def test_shards_supplied_corpus_evenly(spark, shop_dir, documents):
    sharded_pdf = (
        queries.document_shards(spark, shop_dir).toPandas().sort_values("doc_id")
    )
    texts = [doc["text"].encode() for doc in documents]
    assert list(sharded_pdf["size"]) == [len(text) + 1 for text in texts]
    assert list(sharded_pdf["text_crc32"]) == list(map(zlib.crc32, texts))
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 16
        and (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    )
    assert_contiguous_slots(sharded_pdf)
