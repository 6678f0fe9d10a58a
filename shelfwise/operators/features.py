"""Build the nine product features: four scores, the mean price and four skin type indicators.

Listings and answers are each aggregated to one row per product before the join. This prevents join
fan-out from repeated listings and lets map-side aggregation reduce skewed products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import one_hot, truncate
from shelfwise.operators.answers import KNOWN_RESPONSES, with_topic_values
from shelfwise.vocabulary import (
    RESPONSE_SCORES,
    SCORES,
    SKIN_COLUMNS,
    SKIN_TYPE_LETTERS,
    SKIN_TYPES,
    TOPICS,
)


def first_answers(answers: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Return the timestamp, position and value of the first valid answer per product and topic.

    Taking the minimum of a struct makes the result mergeable across batches and supports streaming.
    """
    earliest_sql = "min(struct(crawled_at, response_pos, value))"
    agg_exprs = [
        F.expr(f"{earliest_sql} FILTER (WHERE topic = '{topic}') AS {topic}")
        for topic in TOPICS
    ]
    return (
        with_topic_values(answers).groupBy("pdt_id", *extra_group_cols).agg(*agg_exprs)
    )


def select_answer_values(first_answers_df: DataFrame) -> DataFrame:
    """Keep only the value of each topic's first answer."""
    return first_answers_df.withColumns(
        {topic: F.col(f"{topic}.value") for topic in TOPICS}
    )


def pivot_first_values(answers: DataFrame) -> DataFrame:
    """Pivot to one row per surveyed product and one column per topic (null if no valid answer)."""
    values_df = select_answer_values(first_answers(answers)).dropna(
        how="all", subset=list(TOPICS)
    )
    skin_type_letter = F.get(F.lit(list(SKIN_TYPES)), F.col("skin_type").cast("int"))
    return values_df.withColumn("skin_type", skin_type_letter)


def mean_prices(listings: DataFrame) -> DataFrame:
    """Return each listed product's mean price, or null if none of its listings has a price."""
    return listings.groupBy("pdt_id").agg(F.avg("price").alias("price"))


def encode_features(values_df: DataFrame) -> DataFrame:
    """Encode features for products that have a price and a value for every topic."""
    return values_df.dropna(subset=[*TOPICS, "price"]).select(
        "pdt_id",
        *map(truncate, SCORES),
        "price",
        *one_hot(F.col("skin_type"), SKIN_COLUMNS, range(len(SKIN_TYPES))),
    )


def build_features(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Build features from each topic's first valid answer, with one shuffle per table."""
    return encode_features(
        select_answer_values(first_answers(answers)).join(
            mean_prices(listings), "pdt_id"
        )
    )


def _max_response_percent_sql(topic: str, response: str) -> str:
    condition = f"topic = {TOPICS.index(topic) + 1} AND choice = {KNOWN_RESPONSES.index(response) + 1}"
    return f"max(IF({condition}, response_percent, NULL))"


def _total_score(topic: str) -> Column:
    """Sum the topic's response scores weighted by percent, or return null if it has no responses."""
    percents = {
        response: _max_response_percent_sql(topic, response)
        for response in RESPONSE_SCORES
    }
    total_sql = " + ".join(
        f"{RESPONSE_SCORES[r]} * coalesce({p}, 0)" for r, p in percents.items()
    )
    return F.expr(
        f"IF(coalesce({', '.join(percents.values())}) IS NULL, NULL, {total_sql})"
    )


def _most_common_skin_type() -> Column:
    percents = ", ".join(
        _max_response_percent_sql("skin_type", name) for name in SKIN_TYPE_LETTERS
    )
    return F.expr(f"array_position(array({percents}), greatest({percents})) - 1")


def build_total_features(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Build features from each product's latest survey: total scores and most common skin type.

    Each response counts once per topic, so duplicate survey rows don't inflate a score.
    """
    choices_df = with_topic_values(answers).select(
        "pdt_id",
        "crawled_at",
        F.array_position(F.lit(list(TOPICS)), F.col("topic")).alias("topic"),
        F.array_position(F.lit(list(KNOWN_RESPONSES)), F.col("response")).alias(
            "choice"
        ),
        "response_percent",
    )
    per_crawl_df = choices_df.groupBy("pdt_id", "crawled_at").agg(
        *(_total_score(topic).alias(topic) for topic in SCORES),
        _most_common_skin_type().alias("skin_type"),
    )
    latest_df = per_crawl_df.groupBy("pdt_id").agg(
        F.max_by(F.struct(*TOPICS), "crawled_at").alias("survey")
    )
    values_df = latest_df.select("pdt_id", "survey.*")
    return encode_features(values_df.join(mean_prices(listings), "pdt_id"))


def find_missing_features(listings: DataFrame, answers: DataFrame) -> DataFrame:
    """Return listed products whose features cannot be built, with a flag per missing input."""
    required_cols = [*TOPICS, "price"]
    products = mean_prices(listings).join(first_answers(answers), "pdt_id", "left")
    flags_df = products.select(
        "pdt_id", *(F.isnull(name).alias(f"no_{name}") for name in required_cols)
    )
    return flags_df.filter(F.greatest(*(f"no_{name}" for name in required_cols)))


def compute_score_drift(answers: DataFrame) -> DataFrame:
    """Compare the earliest and latest value of each product score crawled more than once."""
    per_crawl_df = (
        with_topic_values(answers)
        .filter(F.col("topic").isin(*SCORES))
        .groupBy("pdt_id", "topic", "crawled_at")
        .agg(F.min(F.struct("response_pos", "value"))["value"].alias("value"))
    )
    summary_df = per_crawl_df.groupBy("pdt_id", "topic").agg(
        F.count("*").alias("n_crawls"),
        F.min_by("value", "crawled_at").alias("earliest_value"),
        F.max_by("value", "crawled_at").alias("latest_value"),
    )
    drift = F.col("latest_value") - F.col("earliest_value")
    return summary_df.filter(F.col("n_crawls") > 1).withColumn("drift", drift)
