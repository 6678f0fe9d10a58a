"""Jobs that match shopper preferences to segments and products."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models.ensemble import (
    Experiment,
    SavedEnsemble,
    VotingEnsemble,
    majority_vote,
)
from shelfwise.models.settings import ModelSettings
from shelfwise.operators import requests as forms
from shelfwise.operators.neighbours import (
    NeighbourIndex,
    explode_neighbours,
    find_product_neighbours,
    search_approximate,
)
from shelfwise.operators.recommend import (
    ProductSlots,
    demand_and_supply,
    pick_per_segment,
    segment_candidates,
)
from shelfwise.operators.sampling import Labelled
from shelfwise.operators.scaling import FeatureRanges
from shelfwise.operators.segments import Segments
from shelfwise.operators.wish_filter import count_matches, segment_fit
from shelfwise.session import (
    checkpoint_frame,
    run_concurrently,
    resolve_output_dir,
    create_local_frame,
)
from shelfwise.sources.inputs import read_table, table_files
from shelfwise.sources.schemas import MEASURE_FIELDS
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import (
    MEASURES,
    SKIN_COLUMNS,
    SKIN_TYPE_LETTERS,
    probability_names,
)

SHORTLIST_LENGTH = 5
# For small catalogs, the maximum ratio of an approximate neighbour's distance to the exact one's.
APPROXIMATION_FACTOR = 1.2


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled products and the raw shopper requests."""
    table_names = "labeled_products", "shopper_requests"
    return tuple(read_table(spark, data_dir, name) for name in table_names)


def _load_or_fit_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_dir: str | None,
    settings: ModelSettings,
) -> VotingEnsemble:
    """Load the ensemble from ``model_dir`` if given, otherwise fit one on the current products.

    A fitted ensemble is cached in ``output_dir``, if given.
    """
    if model_dir:
        return SavedEnsemble(spark, model_dir).load()
    labelled = read_table(spark, data_dir, "labeled_products")
    if not output_dir:
        return VotingEnsemble.fit(Experiment.prepare(labelled, settings))
    data_version = table_files(spark, data_dir, "labeled_products").version
    return SavedEnsemble(spark, f"{output_dir}/ensemble").load_or_train(
        labelled, data_version, settings
    )


def preference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request as nine features, or report its first invalid field."""
    return forms.validate_requests(read_table(spark, data_dir, "shopper_requests"))


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict each shopper's segment with the ensemble and store one random product from it.

    Random sampling spreads exposure across the whole segment instead of favouring best sellers.
    """
    labelled, raw_requests = _read_inputs(spark, data_dir)
    ensemble, slots = run_concurrently(
        spark,
        lambda: VotingEnsemble.fit(Experiment.prepare(labelled, settings)),
        lambda: ProductSlots.fill(Labelled.count(labelled), seed),
    )
    predictions = ensemble.classify(forms.valid_requests(raw_requests)).select(
        "request_id", "cluster"
    )
    recommendations = slots.draw(predictions).withColumn("valid", F.lit(True))
    invalid_requests = forms.invalid_requests(raw_requests).withColumn(
        "valid", F.lit(False)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/recommendations"
    table = StoredTable(
        spark, path, "request_id bigint, valid boolean, cluster int, pdt_id string"
    )
    table.replace(
        recommendations.unionByName(invalid_requests, allowMissingColumns=True)
    )
    return table.read()


def filter_for_shopper(
    spark: SparkSession,
    data_dir: str,
    spreadability: int = 200,
    irritation: int = 100,
    stickiness: int = 100,
    scent: int = 100,
    price: float = 30_000.0,
    skin_type: str = "건성",
    seed: int = 0,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the products in a shopper's predicted segment, flagging a random one ``recommended``.

    The selection is determined by the preferences and ``seed``; use the visit ID as the seed to
    vary it between visits. With ``output_dir``, the ensemble is trained once and reused for all
    shoppers until the products change. With ``model_dir``, the saved ensemble is used as is.
    """
    preferences = [spreadability, irritation, stickiness, scent, price]
    if skin_type not in SKIN_TYPE_LETTERS:
        raise ValueError(f"skin_type must be one of {', '.join(SKIN_TYPE_LETTERS)}")
    if not all(map(math.isfinite, preferences)):
        raise ValueError("the wished scores and price must be finite")
    schema = f"request_id bigint, {MEASURE_FIELDS}, skin_type string"
    request = forms.encode_preferences(
        create_local_frame(spark, [(0, *preferences, skin_type)], schema)
    )
    labelled = read_table(spark, data_dir, "labeled_products")
    ensemble = _load_or_fit_ensemble(spark, data_dir, output_dir, model_dir, settings)
    max_probability = F.greatest(*probability_names(ensemble.n_segments))
    cluster, probability = (
        ensemble.classify(request).select("cluster", max_probability).collect()[0]
    )
    return segment_candidates(
        labelled, cluster, f"{seed} {preferences} {skin_type}"
    ).select(
        "pdt_id", "cluster", F.lit(probability).alias("probability"), "recommended"
    )


def predict_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict each valid request's segment probabilities with the ensemble in ``output_dir``.

    The ensemble is trained and saved first, unless one already exists for the same products and
    settings. With ``model_dir``, the ensemble saved there is used as is.
    """
    base_dir = None if model_dir else resolve_output_dir(spark, output_dir)
    ensemble = _load_or_fit_ensemble(spark, data_dir, base_dir, model_dir, settings)
    requests = forms.valid_requests(read_table(spark, data_dir, "shopper_requests"))
    probability_cols = probability_names(ensemble.n_segments)
    return ensemble.classify(requests).select(
        "request_id", "cluster", *probability_cols
    )


def recommendation_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute the share of products in each request's predicted segment that match its preferences.

    Shares are reported for the requested skin type, the maximum price, the four minimum scores,
    and all criteria combined. Uses the same ensemble as ``predict_cluster``.
    """
    labelled, raw_requests = _read_inputs(spark, data_dir)
    ensemble = _load_or_fit_ensemble(spark, data_dir, output_dir, model_dir, settings)
    requests = forms.valid_requests(raw_requests, "skin_type")
    predictions = ensemble.classify(
        requests.withColumn("form", F.struct(*MEASURES, "skin_type"))
    )
    preferences = checkpoint_frame(
        predictions.select("request_id", "cluster", "form.*")
    )
    return segment_fit(preferences, Labelled.count(labelled))


def _neighbour_votes(
    spark: SparkSession, data_dir: str, k: int, slack: float
) -> DataFrame:
    """Find each valid request's nearest products and assign ``cluster`` by majority vote."""
    labelled, raw_requests = _read_inputs(spark, data_dir)
    ranges = FeatureRanges.fit(labelled)
    requests = ranges.scale(forms.valid_requests(raw_requests))
    neighbours = search_approximate(
        ranges.scale(labelled), requests, "request_id", k, slack
    )
    return neighbours.withColumn("cluster", majority_vote(F.col("neighbours.cluster")))


def predict_cluster_knn(
    spark: SparkSession, data_dir: str, n_neighbours: int = ModelSettings.n_neighbours
) -> DataFrame:
    """Predict each valid request's segment with exact k-NN (five neighbours by default)."""
    majority_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["cluster"] == F.col("cluster")
    )
    votes = _neighbour_votes(spark, data_dir, n_neighbours, slack=1.0)
    return votes.select(
        "request_id", "cluster", F.size(majority_neighbours).alias("n_votes")
    )


def predict_cluster_knn_approx(
    spark: SparkSession,
    data_dir: str,
    slack: float = APPROXIMATION_FACTOR,
    n_neighbours: int = ModelSettings.n_neighbours,
) -> DataFrame:
    """Return each valid request's approximate k-NN segment and maximum neighbour distance."""
    votes = _neighbour_votes(spark, data_dir, n_neighbours, slack)
    return votes.select(
        "request_id", "cluster", F.array_max("neighbours.distance").alias("radius")
    )


def similar_products_approx(
    spark: SparkSession, data_dir: str, slack: float = APPROXIMATION_FACTOR
) -> DataFrame:
    """Find five similar products per product, so best seller pages can show less exposed ones."""
    labelled = read_table(spark, data_dir, "labeled_products")
    scaled = FeatureRanges.fit(labelled).scale(labelled)
    neighbours = find_product_neighbours(scaled, SHORTLIST_LENGTH, slack=slack)
    by_distance = F.sort_array(
        F.expr("arrays_zip(neighbours.distance, neighbours.pdt_id)")
    )
    return explode_neighbours(
        neighbours.withColumn("neighbours", by_distance), "pdt_id", "similar_pdt_id"
    )


def closest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each valid request's five nearest products that match its skin type and budget."""
    labelled, raw_requests = _read_inputs(spark, data_dir)
    ranges = FeatureRanges.fit(labelled)
    # Skin types are one-hot encoded, so an upper bound on each indicator enforces an exact match.
    upper_bounds = {
        f"unscaled_{name}": F.col(name) for name in ("price", *SKIN_COLUMNS)
    }
    products = ranges.scale(labelled.withColumns(upper_bounds))
    requests = ranges.scale(
        forms.valid_requests(raw_requests).withColumns(upper_bounds)
    )
    index = NeighbourIndex(products, SHORTLIST_LENGTH, list(upper_bounds))
    return explode_neighbours(
        index.search(requests, "request_id"), "request_id", "pdt_id"
    )


def preference_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each request as a hard filter and return the match count and cheapest match."""
    labelled, raw_requests = _read_inputs(spark, data_dir)
    return count_matches(raw_requests, labelled)


def unmet_demand(
    spark: SparkSession, data_dir: str, band_width: int = 10_000
) -> DataFrame:
    """Report how often requests match no products, by skin type and price band."""
    labelled, raw_requests = _read_inputs(spark, data_dir)
    return forms.unmet_by_price_band(
        raw_requests, count_matches(raw_requests, labelled), band_width
    )


def random_pick(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one random product per segment, for shoppers with no stated preferences."""
    return pick_per_segment(read_table(spark, data_dir, "labeled_products"), seed)


def recommend_evenly(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Recommend from each request's nearest segment, balancing exposure across its products."""
    labelled, raw_requests = _read_inputs(spark, data_dir)
    segments = Segments.summarise(labelled)
    requests = segments.assign(forms.valid_requests(raw_requests)).select(
        "request_id", "cluster"
    )
    return ProductSlots.fill(Labelled(labelled, segments.sizes), seed).deal(requests)


def segment_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, shoppers and products per segment, assigning requests by nearest centroid."""
    labelled, raw_requests = _read_inputs(spark, data_dir)
    segments = Segments.summarise(labelled)
    requests = segments.assign(forms.valid_requests(raw_requests, "shopper_id"))
    return demand_and_supply(requests, segments.sizes)
