"""Jobs that build product features from stored listings and survey answers."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import features
from shelfwise.operators.answers import score_answers
from shelfwise.operators.incremental import IncrementalFeatures, filter_affected_weeks
from shelfwise.operators.skew import SALT_COLUMN, salt_both_sides
from shelfwise.session import resolve_output_dir
from shelfwise.sources import schemas
from shelfwise.sources.arrivals import ProcessedFileLog
from shelfwise.sources.inputs import read_all_tables, read_table, run_sql, table_files
from shelfwise.sources.tables import StoredTable

LAST_WEEK = date(2025, 3, 24)

# Survey rows compress 50x, so without the MERGE hint Spark would broadcast millions of them.
_LISTINGS_WITH_ANSWERS_SQL = f"""
    SELECT /*+ MERGE(salted_review_detail) */
           pdt_id, product_name, brand_name, price, review_num,
           review_detailquestion, response, response_percent
    FROM salted_products JOIN salted_review_detail USING (pdt_id, {SALT_COLUMN})
"""


def read_listings_and_answers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the listings and survey answers tables."""
    return read_table(spark, data_dir, "products"), read_table(
        spark, data_dir, "review_detail"
    )


def sql_query(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run an ad hoc SQL query that can reference the input and stored tables by name.

    The stored tables are ``listings``, ``answers``, ``features``, ``segments`` and ``accuracies``.
    """
    return run_sql(spark, sql, read_all_tables(spark, data_dir))


def join_reviews(
    spark: SparkSession, data_dir: str, sql: str = _LISTINGS_WITH_ANSWERS_SQL
) -> DataFrame:
    """Join listings to survey answers on product ID, or run a custom ``sql`` query.

    The query can reference ``products`` and ``review_detail``. Joining their ``salted_`` versions
    on ``(pdt_id, lane)`` gives the same rows, but spreads skewed product keys across tasks.
    """
    listings, answers = read_listings_and_answers(spark, data_dir)
    salted_listings, salted_answers = salt_both_sides(listings, answers, ["pdt_id"])
    tables = {
        "products": listings,
        "review_detail": answers,
        "salted_products": salted_listings,
        "salted_review_detail": salted_answers,
    }
    return run_sql(spark, sql, tables)


def scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the survey answers and map them to scores, weighted rates and skin type codes."""
    return score_answers(read_table(spark, data_dir, "review_detail"))


def pivot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per surveyed product with each topic's first value, or null if missing."""
    return features.pivot_first_values(read_table(spark, data_dir, "review_detail"))


def product_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build nine features per product, overwrite the feature table and return it."""
    path = f"{resolve_output_dir(spark, output_dir)}/features"
    table = StoredTable(spark, path, schemas.PRODUCT_FEATURES_SCHEMA)
    table.replace(features.build_features(*read_listings_and_answers(spark, data_dir)))
    return table.read()


def product_features_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features weighted over all answers in a product's latest survey, not just the first."""
    return features.build_total_features(*read_listings_and_answers(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Preview the first ``n_rows`` feature rows by product ID, with 1-based row numbers."""
    preview = (
        features.build_features(*read_listings_and_answers(spark, data_dir))
        .orderBy("pdt_id")
        .limit(n_rows)
    )
    return preview.select(
        F.row_number().over(Window.orderBy("pdt_id")).alias("row_no"), "*"
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = LAST_WEEK,
) -> DataFrame:
    """Incrementally update the feature table with rows that have arrived since the last run.

    New data is detected by file, so late-arriving rows are included regardless of event time. The
    first run builds the table from rows before the UTC week of ``since`` and treats the rest as an
    increment. ``outcome`` shows whether that week's runs inserted, refreshed or kept a product.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    week_start = since - timedelta(days=since.weekday())
    table = IncrementalFeatures(spark, base_dir)
    file_log = ProcessedFileLog(spark, f"{base_dir}/absorbed_files")
    batches = [
        (schemas.INPUT_TABLES[name], batch)
        for name in ("products", "review_detail")
        for batch in table_files(spark, data_dir, name).unread_batches(file_log)
    ]
    increment_id = f"since {week_start}"
    source_dfs = read_listings_and_answers(spark, data_dir)
    if not file_log.exists():
        is_recent = F.col("crawled_at") >= datetime.combine(week_start, time(), UTC)
        table.build(*(df.filter(~is_recent) for df in source_dfs))
        table.absorb(increment_id, *(df.filter(is_recent) for df in source_dfs))
    elif batches:
        new_dfs = [files.read(ddl) for ddl, files in batches]
        table.absorb(increment_id, *filter_affected_weeks(new_dfs, source_dfs))
    if batches:
        file_log.record(*(files for _, files in batches))
    return table.outcomes(increment_id)
