"""k-NN voting, and a soft-voting ensemble of k-NN, logistic regression and a decision tree."""

import json
import uuid
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import argmax
from shelfwise.models.boosting import BoostedTrees, fit_boosted_trees
from shelfwise.models.decision_tree import DecisionTree, Node, fit_decision_tree
from shelfwise.models.forest import Forest, fit_forest
from shelfwise.models.logistic import LogisticModel, fit_logistic
from shelfwise.models.settings import ModelSettings
from shelfwise.operators.neighbours import NeighbourIndex
from shelfwise.operators.recommend import ProductSlots
from shelfwise.operators.sampling import Labelled, StratifiedSplit
from shelfwise.operators.scaling import FeatureRanges
from shelfwise.session import run_concurrently, create_local_frame
from shelfwise.sources.arrivals import compute_fingerprint
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import probability_names

MEMBERS = ("knn", "logistic", "tree")


def with_vote_shares(found: DataFrame, n_segments: int, prefix: str = "") -> DataFrame:
    """Add each segment's fraction of ``neighbours`` as ``p0``, ``p1``, etc. (uniform if empty)."""
    prob_cols = {
        prefix
        + name: F.expr(
            f"coalesce(try_divide(size(_votes) - size(array_remove(_votes, {segment})),"
            f" size(_votes)), 1 / {n_segments})"
        )
        for segment, name in enumerate(probability_names(n_segments))
    }
    votes_df = found.withColumn("_votes", F.col("neighbours.cluster"))
    return votes_df.withColumns(prob_cols).drop("_votes")


def majority_vote(votes: Column) -> Column:
    """Return the most frequent segment in an array (lowest on ties), or null if it is empty."""
    sort_keys = F.transform(
        votes,
        lambda vote: F.struct(F.size(F.array_remove(votes, vote)), vote.alias("vote")),
    )
    return F.array_min(sort_keys)["vote"]


def most_probable_segment(n_segments: int, prefix: str = "") -> Column:
    """Return the segment with the highest probability, breaking ties by lowest segment number."""
    return argmax([prefix + name for name in probability_names(n_segments)])


@dataclass(frozen=True)
class Experiment:
    """Scaled, labelled products with a train/test ``split`` column, and the training set.

    All models are fitted through this class to prevent test rows from leaking into training.
    """

    settings: ModelSettings
    ranges: FeatureRanges
    products: DataFrame
    train: Labelled

    @classmethod
    def prepare(
        cls, labelled_df: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "Experiment":
        """Scale features using the ranges of all products, and hold out a stratified test set."""
        test_fraction = Fraction(str(settings.test_share))
        ranges, split = run_concurrently(
            labelled_df.sparkSession,
            lambda: FeatureRanges.fit(labelled_df),
            lambda: StratifiedSplit(labelled_df, test_fraction, settings.split_seed),
        )
        scaled_df = ranges.scale(labelled_df)
        return cls(settings, ranges, split.mark(scaled_df), split.train(scaled_df))

    def neighbours(self) -> NeighbourIndex:
        """Build a k-NN index over the training set."""
        return NeighbourIndex(self.train.rows, self.settings.n_neighbours)

    def logistic(self) -> LogisticModel:
        """Fit a logistic regression model on the training set."""
        return fit_logistic(self.train, self.settings.inverse_penalty)

    def tree(self) -> DecisionTree:
        """Fit a decision tree on the training set."""
        return fit_decision_tree(self.train, self.settings.tree_depth)

    def forest(self) -> Forest:
        """Fit a random forest on the training set."""
        return fit_forest(
            self.train,
            n_trees=self.settings.forest_trees,
            max_depth=self.settings.forest_depth,
            features_per_split=self.settings.forest_features_per_split,
            seed=self.settings.forest_seed,
        )

    def boosted_trees(self) -> BoostedTrees:
        """Fit gradient-boosted trees on the training set."""
        return fit_boosted_trees(
            self.train,
            max_rounds=self.settings.boosting_rounds,
            max_depth=self.settings.boosting_depth,
            l1_penalty=self.settings.boosting_l1_penalty,
            learning_rate=self.settings.boosting_learning_rate,
            min_progress=self.settings.boosting_min_progress,
            seed=self.settings.boosting_seed,
            row_share=self.settings.boosting_row_share,
        )


@dataclass(frozen=True)
class VotingEnsemble:
    """Three classifiers fitted on the same scaled data, and the feature ranges used to scale it."""

    settings: ModelSettings
    ranges: FeatureRanges
    neighbours: NeighbourIndex
    logistic: LogisticModel
    tree: DecisionTree

    @classmethod
    def fit(cls, experiment: Experiment) -> "VotingEnsemble":
        """Fit the ensemble members concurrently on the training set."""
        spark = experiment.products.sparkSession
        members = run_concurrently(
            spark, experiment.neighbours, experiment.logistic, experiment.tree
        )
        return cls(experiment.settings, experiment.ranges, *members)

    @property
    def n_segments(self) -> int:
        """The number of segment probabilities in a prediction."""
        return self.tree.n_segments

    def predict(self, scaled_df: DataFrame, row_id: str) -> DataFrame:
        """Add each member's probabilities (e.g. ``knn_p0``) and their means ``p0``, ``p1``, etc."""
        knn_df = with_vote_shares(
            self.neighbours.search(scaled_df, row_id), self.n_segments, "knn_"
        )
        scored_df = self.tree.predict(
            self.logistic.predict(knn_df, "logistic_"), "tree_"
        )
        prob_names = probability_names(self.n_segments)
        mean_cols = {
            p: F.expr(f"(knn_{p} + logistic_{p} + tree_{p}) / 3") for p in prob_names
        }
        return scored_df.withColumns(mean_cols).drop("neighbours", "leaf")

    def classify(self, requests: DataFrame) -> DataFrame:
        """Scale encoded requests, then add their probabilities and predicted ``cluster``."""
        predictions_df = self.predict(self.ranges.scale(requests), "request_id")
        return predictions_df.withColumn(
            "cluster", most_probable_segment(self.n_segments)
        )


class SavedEnsemble:
    """An ensemble stored in ``folder`` as a parameters row that references a k-NN index.

    If ``slots_seed`` is set, the recommendation candidates are saved too, so their segment numbers
    always match the model's. The parameters are written last, so an interrupted save leaves the
    previous model intact.
    """

    def __init__(self, spark: SparkSession, folder: str, slots_seed: int | None = None):
        self._spark = spark
        self._folder = folder
        self._slots_seed = slots_seed
        self._parameters = StoredTable(
            spark, f"{folder}/parameters", "parameters string"
        )

    def _slots(self, version: str) -> StoredTable:
        schema = "cluster int, slot bigint, pdt_id string"
        return StoredTable(self._spark, f"{self._folder}/slots-{version}", schema)

    def _save_slots(
        self, labelled_df: DataFrame, version: str
    ) -> list[tuple[int, int]] | None:
        if self._slots_seed is None:
            return None
        product_slots = ProductSlots.fill(Labelled.count(labelled_df), self._slots_seed)
        self._slots(version).replace(product_slots.slots)
        return list(product_slots.n_slots.items())

    def _read(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"{self._folder} holds no saved ensemble")
        return json.loads(self._parameters.read().first().parameters)

    def exists(self) -> bool:
        """Return whether an ensemble has been saved."""
        return self._parameters.exists()

    def train(self, labelled_df: DataFrame, tag: str, settings: ModelSettings) -> None:
        """Fit and save an ensemble, unless one exists for this data ``tag`` and configuration."""
        tag = compute_fingerprint(tag, settings, self._slots_seed)
        if self._parameters.is_built(tag):
            return
        experiment = Experiment.prepare(labelled_df, settings)
        version = uuid.uuid4().hex
        _, n_slots, logistic, tree = run_concurrently(
            self._spark,
            lambda: experiment.neighbours().save(f"{self._folder}/examples-{version}"),
            lambda: self._save_slots(labelled_df, version),
            experiment.logistic,
            experiment.tree,
        )
        parameters = {
            "version": version,
            "n_slots": n_slots,
            "settings": asdict(settings),
            "ranges": asdict(experiment.ranges),
            "logistic": asdict(logistic),
            "tree": tree.nodes,
        }
        parameters_df = create_local_frame(
            self._spark, [[json.dumps(parameters)]], self._parameters.ddl
        )
        self._parameters.rebuild(tag, lambda: parameters_df)

    def load(self) -> VotingEnsemble:
        """Load the saved ensemble without refitting or rebuilding the k-NN index."""
        parameters = self._read()
        settings = ModelSettings(**parameters["settings"])
        index_path = f"{self._folder}/examples-{parameters['version']}"
        return VotingEnsemble(
            settings,
            FeatureRanges(**parameters["ranges"]),
            NeighbourIndex.load(self._spark, index_path, settings.n_neighbours),
            LogisticModel(**parameters["logistic"]),
            DecisionTree([Node(*node) for node in parameters["tree"]]),
        )

    def load_slots(self) -> ProductSlots:
        """Load the recommendation candidates saved with the ensemble."""
        parameters = self._read()
        if parameters["n_slots"] is None:
            raise FileNotFoundError(
                f"the ensemble in {self._folder} was saved without products"
            )
        slots_df = self._slots(parameters["version"]).read()
        return ProductSlots(
            slots_df, dict(parameters["n_slots"]), self._slots_seed or 0
        )

    def load_or_train(
        self,
        labelled_df: DataFrame,
        tag: str,
        settings: ModelSettings = ModelSettings(),
    ) -> VotingEnsemble:
        """Load the ensemble saved under ``tag``, training it on ``labelled_df`` first if needed."""
        self.train(labelled_df, tag, settings)
        return self.load()
