"""Feature drift between the training data and other populations."""

from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.numbering import add_running_offsets
from shelfwise.session import checkpoint_frame, create_local_frame
from shelfwise.vocabulary import FEATURES


def feature_drift(
    training: DataFrame, populations: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute means, share outside the training range and KS distance per population and feature.

    The Kolmogorov-Smirnov distance is exact. Value counts are aggregated map-side and cumulative
    counts are range-partitioned by value, so no feature is bottlenecked on a single task.
    """
    tables = [training, *populations.values()]
    values = F.posexplode(F.array(*(F.col(name).cast("double") for name in FEATURES)))
    tagged = (
        df.select(F.lit(index).alias("table"), values.alias("nth", "value"))
        for index, df in enumerate(tables)
    )
    counts = {
        f"n{index}": F.count_if(F.col("table") == index) for index in range(len(tables))
    }
    freqs = reduce(DataFrame.union, tagged).groupBy("nth", "value")
    freqs = checkpoint_frame(
        freqs.agg(*(count.alias(name) for name, count in counts.items()))
    )
    sizes = [
        size or 0 for size in freqs.filter("nth = 0").agg(*map(F.sum, counts)).first()
    ]
    offsets = {f"below_{name}": F.col(name) for name in counts}
    cumulative = add_running_offsets(freqs, ["nth", "value"], offsets)

    # Each preceding feature adds a table's full row count to the running total, so subtract it.
    n_below = [
        F.col(name) - F.col("nth").cast("bigint") * n for name, n in zip(offsets, sizes)
    ]
    shares = [F.try_divide(name, F.lit(n)) for name, n in zip(counts, sizes)]
    cdfs = [
        F.try_divide(below + F.col(c), F.lit(n))
        for below, c, n in zip(n_below, counts, sizes)
    ]
    is_outside = (n_below[0] + F.col("n0") == 0) | (n_below[0] == sizes[0])
    reports = []
    for index, name in enumerate(populations, start=1):
        n_outside = F.sum(F.when(is_outside, F.col(f"n{index}")).otherwise(0))
        metrics = {
            "population": F.lit(name),
            "n_rows": F.sum(f"n{index}"),
            "mean_value": F.sum(F.col("value") * shares[index]),
            "training_mean": F.sum(F.col("value") * shares[0]),
            "outside_share": F.try_divide(
                n_outside, F.lit(sizes[index] if sizes[0] else 0)
            ),
            "ks_distance": F.max(F.abs(cdfs[index] - cdfs[0])),
        }
        reports.append(
            F.struct(*(metric.alias(key) for key, metric in metrics.items()))
        )
    feature = F.get(F.lit(list(FEATURES)), "nth").alias("feature")
    drift = cumulative.groupBy(feature).agg(F.array(*reports).alias("reports"))
    drift = drift.select("feature", F.inline("reports"))
    keys = product(populations, FEATURES)
    grid = create_local_frame(
        training.sparkSession, keys, "population string, feature string"
    )
    return grid.join(drift, grid.columns, "left").fillna({"n_rows": 0})
