"""Data quality and cleanup jobs for the stored listings and survey answers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import features, quality
from shelfwise.plans.preparation import read_listings_and_answers
from shelfwise.session import resolve_output_dir, partition_sizing_for
from shelfwise.sources import schemas
from shelfwise.sources.inputs import read_table
from shelfwise.sources.tables import StoredTable


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types, row counts and non-null counts of both tables and the survey pivot."""
    listings, answers = read_listings_and_answers(spark, data_dir)
    dataframes = {
        "products": listings,
        "review_detail": answers,
        "pivot_first": features.pivot_first_values(answers),
    }
    profiles = (
        quality.profile_dataframe(df).select(F.lit(name).alias("frame"), "*")
        for name, df in dataframes.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def align_listings_and_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the per-product listing and survey summaries."""
    return quality.align_summaries(*read_listings_and_answers(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the survey rows dropped by each cleaning rule and those that remain usable."""
    return quality.count_cleaning_outcomes(*read_listings_and_answers(spark, data_dir))


def incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed products that lack features needed for recommendation, and flag which ones."""
    return features.find_missing_features(*read_listings_and_answers(spark, data_dir))


def misfiled_makeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find makeup products miscategorised as skincare, based on their survey questions."""
    return quality.find_makeup_products(*read_listings_and_answers(spark, data_dir))


def unmapped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses with no scoring mapping, and identify spelling variants of known ones."""
    return quality.find_unknown_responses(read_table(spark, data_dir, "review_detail"))


def survey_percent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions whose percentages are missing, out of range or do not sum to about 100."""
    return quality.find_invalid_percentages(
        read_table(spark, data_dir, "review_detail")
    )


def survey_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's drift since the first crawl, which supplies the feature values."""
    return features.compute_score_drift(read_table(spark, data_dir, "review_detail"))


def compact_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a working copy of the survey table, storing each row's count in ``n_copies``."""
    path = f"{resolve_output_dir(spark, output_dir)}/compact_answers"
    table = StoredTable(spark, path, f"{schemas.ANSWERS_SCHEMA}, n_copies bigint")
    table.create(
        read_table(spark, data_dir, "review_detail").withColumn("n_copies", F.lit(1))
    )
    stored_answers = table.read()
    with partition_sizing_for(stored_answers):
        table.replace(quality.merge_copies(stored_answers))
    return table.read()
