"""Validate shopper requests and encode them with the same features as products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import is_finite, one_hot
from shelfwise.functions.text import is_one_of, lookup_value
from shelfwise.vocabulary import FEATURES, MEASURES, SKIN_COLUMNS, SKIN_TYPE_LETTERS


def first_invalid_field() -> Column:
    """Return the name of a request's first invalid field, or null if none. Outliers are valid."""
    numeric_errors = [F.when(~is_finite(name), name) for name in MEASURES]
    skin_type_error = F.when(~is_one_of("skin_type", SKIN_TYPE_LETTERS), "skin_type")
    return F.coalesce(*numeric_errors, skin_type_error)


def encode_preferences(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode valid requests as ``request_id``, ``extra_cols`` and the nine unscaled features."""
    skin_columns = one_hot(F.col("skin_type"), SKIN_COLUMNS, SKIN_TYPE_LETTERS)
    return requests.select("request_id", *extra_cols, *MEASURES, *skin_columns)


def valid_requests(raw_requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode and deduplicate valid requests. Redelivered requests are exact duplicates."""
    return encode_preferences(
        raw_requests.filter(first_invalid_field().isNull()), *extra_cols
    ).distinct()


def invalid_requests(raw_requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and ``problem`` of each request that fails validation."""
    validated = raw_requests.select(
        "request_id", first_invalid_field().alias("problem")
    )
    return validated.filter(F.isnotnull("problem")).distinct()


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """Return one row per request with its nine features, or nulls and a ``problem`` if invalid."""
    encoded = encode_preferences(
        raw_requests.withColumn("problem", first_invalid_field()), "problem"
    )
    features = (
        F.when(F.isnull("problem"), F.col(name)).alias(name) for name in FEATURES
    )
    return encoded.select("request_id", *features, "problem").distinct()


def unmet_by_price_band(
    raw_requests: DataFrame, matches: DataFrame, band_width: int
) -> DataFrame:
    """Count valid requests, and those with no match, by skin type and requested price band."""
    requests = raw_requests.filter(first_invalid_field().isNull()).select(
        "request_id",
        lookup_value("skin_type", SKIN_TYPE_LETTERS).alias("skin_type"),
        (F.col("price") - F.pmod("price", band_width)).alias("price_from"),
    )
    is_unmet = F.col("n_matches") == 0
    return (
        requests.distinct()
        .join(matches, "request_id")
        .groupBy("skin_type", "price_from")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_unmet).alias("n_unmet"),
            F.avg(is_unmet.cast("int")).alias("unmet_share"),
            F.avg("n_matches").alias("mean_matches"),
        )
    )


def hourly_demand(requests: DataFrame) -> DataFrame:
    """Count requests and average their preferences by UTC hour and skin type.

    Expects deduplicated requests. Also works on streaming DataFrames.
    """
    skin_code = F.coalesce(
        lookup_value("skin_type", SKIN_TYPE_LETTERS), F.lit("unknown")
    )
    hourly = requests.groupBy(
        F.window("requested_at", "1 hour"), skin_code.alias("skin_type")
    ).agg(
        F.count("*").alias("n_requests"),
        *(F.avg(F.when(is_finite(m), F.col(m))).alias(f"mean_{m}") for m in MEASURES),
    )
    return hourly.select(F.col("window.start").alias("hour_start"), "*").drop("window")
