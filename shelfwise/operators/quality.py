"""Data quality checks on the stored listings and survey answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_nfc, strip_space
from shelfwise.operators.answers import (
    KNOWN_RESPONSES,
    QUESTION_COL,
    answered_topic,
    is_makeup_question,
    has_known_response,
    has_percent,
)
from shelfwise.vocabulary import MAKEUP_KEYWORDS

# The shop shows whole percentages, so a question's total may differ from 100 by this much.
PERCENT_TOLERANCE = 2


def profile_dataframe(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and non-null count, using a single scan."""
    column_stats = [
        f"named_struct('column_name', '{name}', 'column_pos', {pos}, 'column_type', '{dtype}',"
        f" 'n_rows', count(*), 'n_non_null', count(`{name}`))"
        for pos, (name, dtype) in enumerate(df.dtypes)
    ]
    return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").select(
        F.inline("columns")
    )


def align_summaries(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Full outer join the per-product listing and survey statistics; a missing side is null."""
    listing_stats = listings.groupBy("pdt_id").agg(
        F.count("*").alias("n_listings"), F.avg("price").alias("mean_price")
    )
    survey_stats = answers.groupBy("pdt_id").agg(
        F.count("*").alias("n_answers"),
        F.count_distinct("crawled_at").alias("n_crawls"),
    )
    return listing_stats.join(survey_stats, "pdt_id", "full")


def count_cleaning_outcomes(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Count survey rows and their products by outcome: dropped by each cleaning rule, or usable."""
    rules = {
        "no_percent": ~has_percent(),
        "unknown_response": ~has_known_response(),
        "makeup_question": is_makeup_question(),
        "no_topic": answered_topic().isNull(),
        "usable": F.lit(True),
    }
    first_rule = F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    rule_counts = (
        answers.select("pdt_id", first_rule.alias("rule"))
        .groupBy("pdt_id")
        .agg(*(F.count_if(F.col("rule") == name).alias(name) for name in rules))
    )
    listed_products = listings.groupBy("pdt_id").agg(F.lit(True).alias("listed"))
    count_exprs = {"unlisted": f"IF(listed, 0, {' + '.join(rules)})"}
    count_exprs |= {name: f"IF(listed, {name}, 0)" for name in rules}
    outcomes = [
        f"named_struct('outcome', '{name}', 'n_rows', coalesce(sum({n_rows}), 0),"
        f" 'n_products', count_if({n_rows} > 0))"
        for name, n_rows in count_exprs.items()
    ]
    products = rule_counts.join(listed_products, "pdt_id", "left")
    return products.selectExpr(f"array({', '.join(outcomes)}) AS rows").select(
        F.inline("rows")
    )


def find_makeup_products(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Return products whose surveys contain make-up questions, with their listing counts."""
    makeup_products = (
        answers.filter(is_makeup_question())
        .groupBy("pdt_id")
        .agg(
            *(
                F.max(F.col(QUESTION_COL).contains(keyword)).alias(f"asks_{name}")
                for name, keyword in MAKEUP_KEYWORDS.items()
            )
        )
    )
    listing_counts = listings.groupBy("pdt_id").agg(F.count("*").alias("n_listings"))
    return makeup_products.join(listing_counts, "pdt_id", "left").fillna(
        {"n_listings": 0}
    )


def find_unknown_responses(answers: DataFrame) -> DataFrame:
    """Count out-of-vocabulary responses, suggesting the normalized form if it is a known one."""
    unknown_responses = (
        answers.filter(~F.col("response").isin(*KNOWN_RESPONSES))
        .groupBy("response")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("pdt_id").alias("n_products")
        )
        .withColumn("suggestion", normalize_nfc(strip_space(F.col("response"))))
    )
    normalized = F.col("suggestion")
    return unknown_responses.withColumn(
        "suggestion", F.when(normalized.isin(*KNOWN_RESPONSES), normalized)
    )


def find_invalid_percentages(answers: DataFrame) -> DataFrame:
    """Find questions, per crawl, whose percentages are null, out of range or don't sum to ~100."""
    valid_percent = F.when(
        F.col("response_percent").between(0, 100), F.col("response_percent")
    )
    question_stats = (
        answers.filter(F.isnotnull(QUESTION_COL))
        .distinct()
        .groupBy("pdt_id", "crawled_at", QUESTION_COL)
        .agg(
            F.count("*").alias("n_answers"),
            F.count_if(valid_percent.isNull()).alias("n_bad"),
            F.coalesce(F.sum(valid_percent), F.lit(0.0)).alias("total_percent"),
        )
    )
    is_valid_total = F.col("total_percent").between(
        100 - PERCENT_TOLERANCE, 100 + PERCENT_TOLERANCE
    )
    return question_stats.filter((F.col("n_bad") > 0) | ~is_valid_total)


def merge_copies(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``n_copies``, which is summed. This is idempotent."""
    key_columns = [name for name in df.columns if name != "n_copies"]
    return df.groupBy(key_columns).agg(F.sum("n_copies").alias("n_copies"))
