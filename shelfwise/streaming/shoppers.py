"""Streaming jobs for shopper requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models.ensemble import SavedEnsemble
from shelfwise.models.settings import ModelSettings
from shelfwise.operators.requests import (
    encode_preferences,
    first_invalid_field,
    hourly_demand,
)
from shelfwise.session import cached, run_concurrently, resolve_output_dir
from shelfwise.sources.inputs import read_table
from shelfwise.sources.schemas import INPUT_TABLES
from shelfwise.sources.tables import StoredTable
from shelfwise.streaming.runner import Pace, deduplicate_requests
from shelfwise.vocabulary import MEASURES


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    seed: int = 0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Append one recommendation per valid incoming request, and quarantine invalid requests.

    The ensemble is trained before the first micro-batch and saved with the candidate products.
    Restarts reuse both, regardless of later changes to ``labeled_products``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_store = SavedEnsemble(spark, f"{base_dir}/live_ensemble", slots_seed=seed)
    if not model_store.exists():
        model_store.train(
            read_table(spark, data_dir, "labeled_products"), "initial", settings
        )
    ensemble, slots = run_concurrently(spark, model_store.load, model_store.load_slots)
    quarantine = StoredTable(
        spark,
        f"{base_dir}/invalid_requests",
        f"{INPUT_TABLES['shopper_requests']}, problem string",
    )
    table = StoredTable(
        spark,
        f"{base_dir}/live_recommendations",
        "request_id bigint, shopper_id bigint, requested_at timestamp, cluster int, pdt_id string",
    )

    def write_batch(requests: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        passthrough_cols = ("shopper_id", "requested_at")
        with cached(requests):
            # A replayed batch may have nothing left to write, but must still commit its state.
            batch_slots = slots.for_batch(requests, requests.count())
            quarantine.append(requests.filter(F.isnotnull("problem")), tag)
            predictions = ensemble.classify(
                encode_preferences(
                    requests.filter(F.isnull("problem")), *passthrough_cols
                )
            )
            table.append(
                batch_slots.draw(
                    predictions.select("request_id", *passthrough_cols, "cluster")
                ),
                tag,
            )

    requests = deduplicate_requests(pace.read(spark, data_dir, "shopper_requests"))
    return pace.run(
        requests.withColumn("problem", first_invalid_field()), table, write_batch
    )


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate request counts and mean preferences by hour and skin type, including late data."""
    mean_fields = ", ".join(f"mean_{name} double" for name in MEASURES)
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/hourly_demand",
        f"hour_start timestamp, skin_type string, n_requests bigint, {mean_fields}",
        key=["hour_start", "skin_type"],
    )
    requests = deduplicate_requests(pace.read(spark, data_dir, "shopper_requests"))
    return pace.upsert(hourly_demand(requests), table)
