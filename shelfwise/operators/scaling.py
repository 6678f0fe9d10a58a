"""Min-max scaling of the nine features, with ranges that can be stored and applied to requests."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.numeric import double_sql
from shelfwise.session import create_local_frame
from shelfwise.vocabulary import FEATURES

RANGES_SCHEMA = "feature string, min_value double, max_value double"


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each feature, in the order of ``FEATURES``."""

    low: list[float]
    high: list[float]

    @classmethod
    def fit(cls, products: DataFrame) -> "FeatureRanges":
        """Compute the ranges in one aggregation. All bounds are zero for empty input."""
        bound_exprs = [
            f"nvl(double({agg}({name})), 0)"
            for agg in ("min", "max")
            for name in FEATURES
        ]
        bounds = list(products.selectExpr(*bound_exprs).first())
        return cls(bounds[: len(FEATURES)], bounds[len(FEATURES) :])

    @classmethod
    def from_frame(cls, df: DataFrame) -> "FeatureRanges":
        """Load the ranges from a DataFrame produced by ``to_frame``."""
        bounds = {row.feature: row for row in df.collect()}
        return cls(
            [bounds[n].min_value for n in FEATURES],
            [bounds[n].max_value for n in FEATURES],
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the ranges as a DataFrame with one row per feature."""
        return create_local_frame(
            spark, zip(FEATURES, self.low, self.high, strict=True), RANGES_SCHEMA
        )

    @property
    def spans(self) -> np.ndarray:
        """The width of each range. A constant feature uses a width of 1, so it scales to 0."""
        widths = np.subtract(self.high, self.low)
        return np.where(widths > 0, widths, 1.0)

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with scaled values. Out-of-range values are not clipped."""
        scaled_exprs = {
            name: f"({name} - {double_sql(low)}) / {double_sql(span)} AS {name}"
            for name, low, span in zip(FEATURES, self.low, self.spans, strict=True)
        }
        return df.selectExpr(
            *(scaled_exprs.get(name, f"`{name}`") for name in df.columns)
        )
