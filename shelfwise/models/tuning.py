"""Cross-validation of the ensemble's base models."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.models.decision_tree import fit_decision_tree
from shelfwise.models.ensemble import majority_vote, most_probable_segment
from shelfwise.models.logistic import fit_logistic
from shelfwise.operators.neighbours import NeighbourIndex
from shelfwise.operators.numbering import add_running_offset
from shelfwise.operators.sampling import Labelled, lookup_by_cluster
from shelfwise.session import checkpoint_frame, run_concurrently, create_local_frame

_SCORES_SCHEMA = (
    "model string, setting double, fold int, n_test bigint, n_correct bigint"
)


def with_folds(products: Labelled, n_folds: int) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin within each cluster in product ID order."""
    numbered = add_running_offset(products.rows, ["cluster", "pdt_id"], F.lit(1), "nth")
    clusters = sorted(products.sizes)
    offsets = dict(
        zip(clusters, accumulate(map(products.sizes.get, clusters), initial=0))
    )
    fold = (F.col("nth") - lookup_by_cluster(offsets)) % n_folds
    return numbered.withColumn("fold", fold.cast("int")).drop("nth")


def _count_correct(
    model_name: str, fold: int, test: DataFrame, preds: dict[float, Column]
) -> list[tuple]:
    correct_counts = (F.count_if(pred == F.col("cluster")) for pred in preds.values())
    n_test, *n_correct = test.agg(F.count("*"), *correct_counts).first()
    return [
        (model_name, float(s), fold, n_test, n)
        for s, n in zip(preds, n_correct, strict=True)
    ]


def _evaluate_knn(
    train: Labelled, test: DataFrame, fold: int, counts: Sequence[int]
) -> list:
    """Evaluate every k in ``counts`` with one search, since neighbours are sorted by distance."""
    neighbours = NeighbourIndex(train.rows, max(counts)).search(test, "pdt_id")
    preds = {k: majority_vote(F.slice("neighbours.cluster", 1, k)) for k in counts}
    return _count_correct("knn_classify", fold, neighbours, preds)


def _evaluate_models(
    name: str, train: Labelled, test: DataFrame, fold: int, models: dict
) -> list:
    prefixes = {setting: f"model{index}_" for index, setting in enumerate(models)}
    scored = reduce(lambda df, s: models[s].predict(df, prefixes[s]), models, test)
    preds = {
        s: most_probable_segment(train.n_segments, prefix)
        for s, prefix in prefixes.items()
    }
    return _count_correct(name, fold, scored, preds)


def _evaluate_logistic(
    train: Labelled, test: DataFrame, fold: int, values: Sequence[float]
) -> list:
    models = {value: fit_logistic(train, value) for value in values}
    return _evaluate_models("logistic_ovr", train, test, fold, models)


def _evaluate_trees(
    train: Labelled, test: DataFrame, fold: int, depths: Sequence[int]
) -> list:
    """Evaluate all depths with one fit, since a shallower tree is a truncation of a deeper one."""
    deepest = fit_decision_tree(train, max(depths))
    return _evaluate_models(
        "decision_tree", train, test, fold, {d: deepest.cut_to(d) for d in depths}
    )


def cross_validate(
    products: Labelled,
    n_folds: int,
    neighbour_counts: Sequence[int],
    inverse_penalties: Sequence[float],
    tree_depths: Sequence[int],
) -> DataFrame:
    """Score each base model per hyperparameter value and non-empty fold of the scaled ``products``.

    ``chosen`` marks each model's most accurate setting, with ties going to the lowest value. The
    result is empty if fewer than two folds contain products.
    """
    if n_folds < 2 or not (neighbour_counts and inverse_penalties and tree_depths):
        raise ValueError(
            "give two folds or more, and at least one setting for each member"
        )
    spark, scores = products.rows.sparkSession, []
    if (n_nonempty_folds := min(n_folds, max(products.sizes.values(), default=0))) > 1:
        df, trials = checkpoint_frame(with_folds(products, n_folds)), []
        for fold in range(n_nonempty_folds):
            train_sizes = {
                c: n - len(range(fold, n, n_folds)) for c, n in products.sizes.items()
            }
            held_out = F.col("fold") == fold
            train = Labelled(
                df.filter(~held_out), {c: n for c, n in train_sizes.items() if n}
            )
            trials += [
                partial(
                    _evaluate_knn, train, df.filter(held_out), fold, neighbour_counts
                ),
                partial(
                    _evaluate_logistic,
                    train,
                    df.filter(held_out),
                    fold,
                    inverse_penalties,
                ),
                partial(_evaluate_trees, train, df.filter(held_out), fold, tree_depths),
            ]
        scores = [
            score for trial in run_concurrently(spark, *trials) for score in trial
        ]
    setting_window = Window.partitionBy("model", "setting")
    accuracy = F.sum("n_correct").over(setting_window) / F.sum("n_test").over(
        setting_window
    )
    rank = F.rank().over(
        Window.partitionBy("model").orderBy(F.desc("cv_accuracy"), "setting")
    )
    scored = create_local_frame(spark, scores, _SCORES_SCHEMA).withColumn(
        "cv_accuracy", accuracy
    )
    return scored.withColumn("chosen", rank == 1)
