"""Incrementally update a stored feature table from new crawls without rereading old ones."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_week_start
from shelfwise.operators.features import (
    encode_features,
    first_answers,
    select_answer_values,
)
from shelfwise.session import cached, checkpoint_frame
from shelfwise.sources import schemas
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import TOPICS

_FIRST_ANSWER_TYPE = "struct<crawled_at timestamp, response_pos int, value double>"
_SUMMARY_KEY = ["pdt_id", "week"]
_SUMMARY_SCHEMA = ", ".join(
    [
        "pdt_id string, week date, price_sum double, n_prices bigint",
        *(f"{topic} {_FIRST_ANSWER_TYPE}" for topic in TOPICS),
    ]
)
_FEATURES_SCHEMA = (
    f"{schemas.PRODUCT_FEATURES_SCHEMA}, inserted_by string, updated_by string"
)


def build_weekly_summaries(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute partial feature aggregates for each product and week present in either input."""
    week = utc_week_start(F.col("crawled_at")).alias("week")
    prices_df = listings.groupBy("pdt_id", week).agg(
        F.sum(F.col("price").cast("double")).alias("price_sum"),
        F.count("price").alias("n_prices"),
    )
    return prices_df.join(first_answers(answers, week), _SUMMARY_KEY, "full")


def merge_weekly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the output of ``build_weekly_summaries`` into per-product features."""
    merged_df = summaries.groupBy("pdt_id").agg(
        F.try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("price"),
        *(F.min(topic).alias(topic) for topic in TOPICS),
    )
    return encode_features(select_answer_values(merged_df))


def filter_affected_weeks(
    incoming_dfs: Sequence[DataFrame], tables: Sequence[DataFrame]
) -> list[DataFrame]:
    """Filter each table to the (product, week) keys present in any of ``incoming_dfs``."""
    week = utc_week_start(F.col("crawled_at")).alias("week")
    affected_keys_df = reduce(
        DataFrame.union, (df.select("pdt_id", week) for df in incoming_dfs)
    )
    affected_keys_df = checkpoint_frame(affected_keys_df.distinct())
    first_week = affected_keys_df.agg(F.min("week")).first()[0] or date.max
    # Predicate pushdown on the timestamp skips files from before the earliest affected week.
    is_recent = F.col("crawled_at") >= datetime.combine(first_week, time(), UTC)
    recent_dfs = (df.filter(is_recent).select("*", week) for df in tables)
    return [
        df.join(affected_keys_df, _SUMMARY_KEY, "left_semi").drop("week")
        for df in recent_dfs
    ]


class IncrementalFeatures:
    """Maintains the feature table and its underlying weekly summaries in ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.summaries = StoredTable(
            spark, f"{base_path}/weekly_summaries", _SUMMARY_SCHEMA, _SUMMARY_KEY
        )
        self.features = StoredTable(
            spark, f"{base_path}/current_features", _FEATURES_SCHEMA, ["pdt_id"]
        )

    def build(self, listings: DataFrame, answers: DataFrame) -> None:
        """Run a full refresh of both tables from the given listings and answers."""
        self.summaries.replace(build_weekly_summaries(listings, answers))
        audit_cols = dict.fromkeys(["inserted_by", "updated_by"], F.lit("first build"))
        self.features.replace(
            merge_weekly_summaries(self.summaries.read()).withColumns(audit_cols)
        )

    def absorb(
        self, increment_id: str, listings: DataFrame, answers: DataFrame
    ) -> None:
        """Upsert features for only the products affected by the given increment.

        The increment must contain all rows to date for each product and week it covers. Those
        summaries are overwritten, so replayed or overlapping increments never double-count a price.
        """
        increment_lit = F.lit(increment_id)
        with cached(build_weekly_summaries(listings, answers)) as weekly_df:
            self.summaries.upsert(weekly_df)
            summaries, existing_df = (
                table.read().join(
                    weekly_df.select("pdt_id").distinct(), "pdt_id", "left_semi"
                )
                for table in (self.summaries, self.features)
            )
            merged_df = merge_weekly_summaries(summaries)
            updates_df = merged_df.join(
                existing_df.select("pdt_id", "inserted_by"), "pdt_id", "left"
            )
            audit_cols = {
                "inserted_by": F.coalesce("inserted_by", increment_lit),
                "updated_by": increment_lit,
            }
            self.features.upsert(updates_df.withColumns(audit_cols))

    def outcomes(self, increment_id: str) -> DataFrame:
        """Return the stored features with each row's upsert ``outcome`` for the given increment."""
        outcome = (
            F.when(F.col("inserted_by") == increment_id, "inserted")
            .when(F.col("updated_by") == increment_id, "refreshed")
            .otherwise("kept")
        )
        return (
            self.features.read()
            .withColumn("outcome", outcome)
            .drop("inserted_by", "updated_by")
        )
