"""End-to-end pipelines: ingest, prepare, segment, train and recommend."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models.ensemble import Experiment, SavedEnsemble
from shelfwise.models.evaluation import rank_by_accuracy
from shelfwise.models.settings import ModelSettings
from shelfwise.operators.features import build_features
from shelfwise.operators.requests import valid_requests
from shelfwise.plans.classification import ALL_MODELS, fit_predict_all_models
from shelfwise.plans.collection import collect_catalog, load_listings, load_surveys
from shelfwise.plans.segmentation import label_products, segment_products
from shelfwise.session import run_concurrently, resolve_output_dir
from shelfwise.shop import Shop
from shelfwise.sources import schemas
from shelfwise.sources.arrivals import compute_fingerprint
from shelfwise.sources.inputs import read_table, table_files
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import FEATURES, N_SEGMENTS


def pages_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    shop: Shop = Shop(),
    n_segments: int = N_SEGMENTS,
    segment_seed: int = 0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Segment the products in the crawled pages, and recommend a product for each valid request.

    Each stage's output is tagged with a fingerprint of its inputs, so a rerun resumes after the
    last completed stage. New requests rerun only the last stage, and only new pages are parsed.
    """
    folder = resolve_output_dir(spark, output_dir)
    catalog = collect_catalog(spark, data_dir, folder, shop)

    features = StoredTable(spark, f"{folder}/features", schemas.PRODUCT_FEATURES_SCHEMA)
    features.rebuild(
        catalog.tag, lambda: build_features(catalog.listings, catalog.answers)
    )

    tag = compute_fingerprint(catalog.tag, n_segments, segment_seed)
    segments = StoredTable(spark, f"{folder}/segments", schemas.PRODUCT_SEGMENTS_SCHEMA)
    segments.rebuild(
        tag, lambda: label_products(features.read(), False, n_segments, segment_seed)
    )
    labelled = segments.read()

    def recommend() -> DataFrame:
        saved = SavedEnsemble(spark, f"{folder}/ensemble", slots_seed=seed)
        saved.train(labelled, tag, settings)
        ensemble, slots = run_concurrently(spark, saved.load, saved.load_slots)
        requests = valid_requests(read_table(spark, data_dir, "shopper_requests"))
        return slots.draw(ensemble.classify(requests).select("request_id", "cluster"))

    requests_version = table_files(spark, data_dir, "shopper_requests").version
    schema = "request_id bigint, cluster int, pdt_id string"
    recommendations = StoredTable(spark, f"{folder}/catalog_recommendations", schema)
    recommendations.rebuild(
        compute_fingerprint(tag, requests_version, settings, seed), recommend
    )

    products = labelled.selectExpr(
        "'product' AS kind", "pdt_id AS id", "cluster", "pdt_id"
    )
    return products.union(
        recommendations.read().selectExpr(
            "'request'", "string(request_id)", "cluster", "pdt_id"
        )
    )


def retrain_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop: Shop = Shop(),
    n_segments: int = N_SEGMENTS,
    segment_seed: int = 0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Append the new crawl to the stored history, and rebuild features, segments and classifiers.

    Each step reads the table written by the previous step, and can be run on its own by passing
    ``output_dir`` as its ``data_dir``. Returns each product with its split and all six predicted
    segments. Each model's accuracy is written to the ``accuracies`` table.
    """
    folder = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        lambda: load_listings(spark, data_dir, folder, shop),
        lambda: load_surveys(spark, data_dir, folder, shop),
    )
    segments = segment_products(
        spark, folder, folder, n_segments=n_segments, seed=segment_seed
    )
    predicted_segments = fit_predict_all_models(
        Experiment.prepare(segments, settings)
    ).drop(*FEATURES, "cluster")

    fields = [
        schemas.PRODUCT_SEGMENTS_SCHEMA,
        "split string",
        *(f"{name} int" for name in ALL_MODELS),
    ]
    predictions = StoredTable(spark, f"{folder}/predictions", ", ".join(fields))
    predictions.replace(segments.join(predicted_segments, "pdt_id"))
    accuracies = StoredTable(spark, f"{folder}/accuracies", schemas.ACCURACIES_SCHEMA)
    accuracies.replace(rank_by_accuracy(predictions.read(), ALL_MODELS))
    return predictions.read()
