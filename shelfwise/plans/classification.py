"""Jobs that train, compare and explain classifiers that predict a product's segment.

The classifiers are trained on the same stratified 80% split of ``labeled_products``, and predict
for all products. The hyperparameter values mentioned here are the defaults of ``settings``.
"""

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models import evaluation
from shelfwise.models.decision_tree import fit_decision_tree
from shelfwise.models.ensemble import (
    MEMBERS,
    Experiment,
    SavedEnsemble,
    VotingEnsemble,
    majority_vote,
    most_probable_segment,
    with_vote_shares,
)
from shelfwise.models.forest import fit_forest
from shelfwise.models.logistic import fit_logistic
from shelfwise.models.settings import ModelSettings
from shelfwise.models.tuning import cross_validate
from shelfwise.operators.batches import with_batch_columns
from shelfwise.operators.drift import feature_drift
from shelfwise.operators.features import build_features
from shelfwise.operators.neighbours import find_product_neighbours
from shelfwise.operators.requests import valid_requests
from shelfwise.operators.sampling import Labelled, StratifiedSplit, add_class_weights
from shelfwise.operators.scaling import RANGES_SCHEMA, FeatureRanges
from shelfwise.operators.segments import Segments
from shelfwise.plans.preparation import read_listings_and_answers
from shelfwise.session import (
    run_concurrently,
    resolve_output_dir,
    create_local_frame,
    repartition_across_cores,
)
from shelfwise.sources.inputs import read_table, table_files
from shelfwise.sources.schemas import SCALED_FEATURE_FIELDS
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import probability_names

_TREE_RULES_SCHEMA = "node int, feature string, threshold double, n_products bigint, predicted int, gini double"
# Column prefix of each model's probabilities in the ensemble output.
_ENSEMBLE_MODELS = {
    "knn_classify": "knn_",
    "logistic_ovr": "logistic_",
    "decision_tree": "tree_",
    "soft_vote": "",
}
ALL_MODELS = (*_ENSEMBLE_MODELS, "random_forest", "boosted_trees")


def _read_labelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_products")


def _format_predictions(
    experiment: Experiment, predictions: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    names = probability_names(experiment.train.n_segments)
    predicted = most_probable_segment(len(names)).alias("predicted")
    return predictions.select(
        "pdt_id", "cluster", "split", predicted, *names, *extra_columns
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the labelled products' features to [0, 1], and save the ranges for scaling requests."""
    labelled = _read_labelled_products(spark, data_dir)
    ranges = FeatureRanges.fit(labelled)
    path = f"{resolve_output_dir(spark, output_dir)}/feature_ranges"
    StoredTable(spark, path, RANGES_SCHEMA).replace(ranges.to_frame(spark))
    return ranges.scale(labelled)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Split the labelled products 80/20 into train and test sets, stratified by segment."""
    labelled = _read_labelled_products(spark, data_dir).select("pdt_id", "cluster")
    return StratifiedSplit(labelled, seed=seed).mark(labelled)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's balanced class weight, so that all segments have equal total weight."""
    return add_class_weights(
        Labelled.count(
            _read_labelled_products(spark, data_dir).select("pdt_id", "cluster")
        )
    )


def knn_classify(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each product's segment by the vote of its five nearest training neighbours."""
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    neighbours = experiment.neighbours().search(experiment.products, "pdt_id")
    return _format_predictions(
        experiment, with_vote_shares(neighbours, experiment.train.n_segments)
    )


def logistic_ovr(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each product's segment with class-weighted one-versus-rest logistic regression."""
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    return _format_predictions(
        experiment, experiment.logistic().predict(experiment.products)
    )


def decision_tree(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each product's segment with a class-weighted decision tree of depth three."""
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    return _format_predictions(
        experiment, experiment.tree().predict(experiment.products), "leaf"
    )


def soft_vote(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each product's segment by averaging the k-NN, logistic and tree probabilities."""
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    predictions = VotingEnsemble.fit(experiment).predict(experiment.products, "pdt_id")
    names = probability_names(experiment.train.n_segments)
    return _format_predictions(
        experiment, predictions, *(f"{member}_{p}" for member in MEMBERS for p in names)
    )


def random_forest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each product's segment with a random forest of 1,000 trees of depth five."""
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    return _format_predictions(
        experiment,
        experiment.forest().predict(
            repartition_across_cores(experiment.products, "pdt_id")
        ),
    )


def boosted_trees(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each product's segment with gradient-boosted trees, using early stopping."""
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    model = experiment.boosted_trees()
    n_rounds = F.lit(len(model.rounds)).alias("n_rounds")
    return _format_predictions(
        experiment,
        model.predict(repartition_across_cores(experiment.products, "pdt_id")),
        n_rounds,
    )


def _add_ensemble_predictions(
    ensemble: VotingEnsemble, products: DataFrame
) -> DataFrame:
    """Add a column of predicted segments for the ensemble and for each of its members."""
    prediction_columns = (
        most_probable_segment(ensemble.n_segments, prefix).alias(name)
        for name, prefix in _ENSEMBLE_MODELS.items()
    )
    return ensemble.predict(products, "pdt_id").select(
        *products.columns, *prediction_columns
    )


def fit_predict_all_models(experiment: Experiment) -> DataFrame:
    """Fit ``ALL_MODELS`` concurrently, and add one prediction column per model to the products."""
    ensemble, *tree_models = run_concurrently(
        experiment.products.sparkSession,
        lambda: VotingEnsemble.fit(experiment),
        experiment.forest,
        experiment.boosted_trees,
    )
    return with_batch_columns(
        _add_ensemble_predictions(ensemble, experiment.products),
        "random_forest int, boosted_trees int",
        lambda batch: [model.probabilities(batch).argmax(0) for model in tree_models],
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train all six classifiers on the same training set, and rank them by test accuracy."""
    predictions = fit_predict_all_models(
        Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    )
    return evaluation.rank_by_accuracy(predictions, ALL_MODELS)


def segment_precision_recall(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute test precision and recall per segment, for the ensemble and each of its members.

    Overall accuracy can hide a small segment whose products would never be recommended.
    """
    experiment = Experiment.prepare(_read_labelled_products(spark, data_dir), settings)
    held_out = experiment.products.filter(F.col("split") == "test")
    predictions = _add_ensemble_predictions(VotingEnsemble.fit(experiment), held_out)
    return evaluation.precision_and_recall(predictions, list(_ENSEMBLE_MODELS))


def knn_confusion(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute the leave-one-out confusion matrix of the k-NN classifier."""
    labelled = _read_labelled_products(spark, data_dir)
    scaled = FeatureRanges.fit(labelled).scale(labelled)
    neighbours = find_product_neighbours(scaled, settings.n_neighbours).filter(
        F.size("neighbours") > 0
    )
    predicted = majority_vote(F.col("neighbours.cluster"))
    return evaluation.confusion_matrix(neighbours.withColumn("predicted", predicted))


def logistic_coefficients(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return per-segment coefficients of a logistic model fitted on all products' scaled features."""
    labelled = _read_labelled_products(spark, data_dir)
    segments = Segments.summarise(labelled)
    scaled = Labelled(segments.ranges.scale(labelled), segments.sizes)
    model = fit_logistic(scaled, settings.inverse_penalty)
    fitted = zip(model.clusters, model.coefficients, model.objectives, strict=True)
    rows = [
        (cluster, *coefficients, objective)
        for cluster, coefficients, objective in fitted
    ]
    schema = f"cluster int, intercept double, {SCALED_FEATURE_FIELDS}, objective double"
    return create_local_frame(spark, rows if len(segments.sizes) > 1 else [], schema)


def decision_tree_rules(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the rules of a depth-three decision tree fitted on all products.

    Thresholds are in the original units, so the rules can be used as filter questions.
    """
    tree = fit_decision_tree(
        Labelled.count(_read_labelled_products(spark, data_dir)), settings.tree_depth
    )
    rows = [
        (
            node.number,
            node.feature,
            node.threshold,
            node.n_products,
            node.predicted,
            node.gini,
        )
        for node in tree.nodes
        if node.n_products
    ]
    return create_local_frame(spark, rows, _TREE_RULES_SCHEMA)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Rank the features by random forest importance, to check whether price dominates."""
    importances = fit_forest(
        Labelled.count(_read_labelled_products(spark, data_dir)),
        settings.forest_trees,
        settings.forest_depth,
        settings.forest_features_per_split,
        settings.forest_seed,
    ).importances()
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
    rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
    return create_local_frame(
        spark, rows, "feature string, importance double, place int"
    )


def tune_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighbour_counts: Sequence[int] = (1, 5, 15),
    inverse_penalties: Sequence[float] = (0.1, 1.0, 10.0),
    tree_depths: Sequence[int] = (3, 5, 7),
    n_folds: int = 5,
) -> DataFrame:
    """Tune each ensemble member's hyperparameter by cross-validation, and save the best ensemble.

    The ensemble is refitted on all products and saved to ``<output_dir>/tuned_ensemble``. Pass that
    path as ``model_dir`` to the jobs that score requests.
    """
    labelled = _read_labelled_products(spark, data_dir)
    segments = Segments.summarise(labelled)
    scaled = Labelled(segments.ranges.scale(labelled), segments.sizes)
    scores = cross_validate(
        scaled, n_folds, neighbour_counts, inverse_penalties, tree_depths
    )
    best_params = {row.model: row.setting for row in scores.filter("chosen").collect()}
    settings = ModelSettings(
        test_share=0.0,
        n_neighbours=int(best_params.get("knn_classify", min(neighbour_counts))),
        inverse_penalty=best_params.get("logistic_ovr", min(inverse_penalties)),
        tree_depth=int(best_params.get("decision_tree", min(tree_depths))),
    )
    saved = SavedEnsemble(
        spark, f"{resolve_output_dir(spark, output_dir)}/tuned_ensemble"
    )
    saved.train(
        labelled, table_files(spark, data_dir, "labeled_products").version, settings
    )
    return scores


def training_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift of the current catalog and shopper requests from the training data.

    A large ``ks_distance`` or ``outside_share`` indicates that the models need retraining.
    """
    populations = {
        "catalog": build_features(*read_listings_and_answers(spark, data_dir)),
        "requests": valid_requests(read_table(spark, data_dir, "shopper_requests")),
    }
    return feature_drift(_read_labelled_products(spark, data_dir), populations)
