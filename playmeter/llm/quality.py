"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses only the document text, the other only the page metadata. In each round, both score
all unlabelled documents, and each one's high-confidence predictions become pseudo-labels for the other.
Both are calibrated on held-out labelled rows, so an uninformative view is never confident and produces
no pseudo-labels. The same rows are used to fit the weights that combine the two views.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm import words as W
from playmeter.llm.frames import sample_by_hash, row_key, stored
from playmeter.llm.quality_views import (
    Logistic,
    Ramps,
    metadata_features,
    one_hot,
    sigmoid,
    text_features,
)
from playmeter.operators.keys import union_by_name

VIEWS = ("content", "metadata")
MIN_SCORE = 0.5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    ``metadata`` lists the columns of the metadata view. At most ``max_labelled`` labelled documents, sampled
    by hash, are collected for fitting, with a quarter held out for calibration. In each of the ``rounds``, a
    view pseudo-labels up to ``exchanged`` more documents, stratified by class, whose calibrated class
    probability is at least ``confidence``. These settings bound the memory used for fitting.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 20_000
    rounds: int = 3
    exchanged: int = 1_000
    confidence: float = 0.9


@dataclass(frozen=True)
class ViewClassifier:
    """A single-view classifier calibrated with Platt scaling."""

    basis: Callable[[np.ndarray], np.ndarray]
    classifier: Logistic
    calibration: Logistic

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds that each row is high quality."""
        return self.calibration.log_odds(
            self.classifier.log_odds(self.basis(features))[:, None]
        )


@dataclass(frozen=True)
class QualityModel:
    """A stacked ensemble of both view classifiers. ``taught`` holds each view's pseudo-label count per round."""

    metadata: Sequence[str]
    views: dict[str, ViewClassifier]
    combination: Logistic
    taught: tuple[dict[str, int], ...] = ()

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return each row's ``doc_id``, probabilities (``content_score``, ``metadata_score``, ``score``) and ``kept`` flag.

        A null or blank text scores 0. Null metadata is treated as its own category.
        """
        scored = docs.select("doc_id", self._scores_of(docs).alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored.withColumn("kept", F.col("score") >= min_score)

    def drop_rejected(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Keep the rows that score at least ``min_score``, preserving all columns."""
        return docs.filter(self._scores_of(docs)["score"] >= min_score)

    def scores(self, content: Column, metadata: Column) -> Column:
        """Compute the three probabilities from content (raw text or extracted features) and metadata features."""

        # Extract features and predict in one UDF: two chained UDFs would each hold a Python worker per core.
        @F.arrow_udf(
            "struct<content_score: double, metadata_score: double, score: double>"
        )
        def predict(content: pa.Array, metadata: pa.Array) -> pa.Array:
            content_features = (
                content
                if pa.types.is_list(content.type)
                else _extract_content_features(content)
            )
            features = {
                "content": _to_matrix(content_features),
                "metadata": _to_matrix(metadata),
            }
            view_log_odds = _predict_view_log_odds(self.views, features)
            has_words = features["content"][:, 0] > 0
            probabilities = [
                *sigmoid(view_log_odds).T,
                sigmoid(self.combination.log_odds(view_log_odds)) * has_words,
            ]
            return pa.StructArray.from_arrays(
                np.round(probabilities, 9), ["content_score", "metadata_score", "score"]
            )

        return predict(content, metadata)

    def _scores_of(self, docs: DataFrame) -> Column:
        return self.scores(docs["text"], metadata_features(docs, self.metadata))


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad) and the unlabelled documents.

    Null labels are ignored. Conflicting labels are resolved by majority vote, and a tie leaves the document
    unlabelled. With no labels, every text scores 0.5; with labels of only one class, every text gets that class.
    """
    votes = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
    )
    majority_labels = votes.filter("vote != 0.5").select(
        "doc_id", F.round("vote").alias("label")
    )
    features = docs.select(
        "doc_id",
        F.xxhash64(row_key(docs)).alias("draw"),
        F.arrow_udf(_extract_content_features, "array<float>")(docs["text"]).alias(
            "content"
        ),
        metadata_features(docs, config.metadata).alias("metadata"),
    )
    dataset = stored(features.join(majority_labels, "doc_id", "left").drop("doc_id"))
    labelled = dataset.filter("label IS NOT NULL")
    sample = sample_by_hash(labelled, config.max_labelled, labelled.count()).toArrow()
    if not len(sample):
        baseline = ViewClassifier(
            lambda rows: rows[:, :0], Logistic(np.zeros(1)), Logistic(np.zeros(2))
        )
        return QualityModel(
            config.metadata, dict.fromkeys(VIEWS, baseline), Logistic(np.zeros(3))
        )

    holdout_set = sample.slice(len(sample) * 3 // 4)
    train_set = sample.slice(0, max(len(sample) * 3 // 4, 1))
    positive_rate = sample["label"].to_numpy().mean()
    model = _fit_model(config, dict.fromkeys(VIEWS, train_set), holdout_set, ())
    for round_num in range(1, config.rounds + 1):
        scored = dataset.filter("label IS NULL").withColumn(
            "scores", model.scores(F.col("content"), F.col("metadata"))
        )
        pseudo_labels = _select_pseudo_labels(
            scored, round_num * config.exchanged, positive_rate, config.confidence
        )
        train_sets = {
            student: pa.concat_tables(
                [train_set, pseudo_labels[teacher].cast(train_set.schema)]
            )
            for student, teacher in zip(VIEWS, reversed(VIEWS), strict=True)
        }
        model = _fit_model(
            config,
            train_sets,
            holdout_set,
            (*model.taught, {view: len(pseudo_labels[view]) for view in VIEWS}),
        )
    return model


def _select_pseudo_labels(
    scored: DataFrame, max_docs: int, positive_rate: float, min_confidence: float
) -> dict[str, pa.Table]:
    """Sample up to ``max_docs`` confident predictions per view. Resampling each round lets earlier errors drop out."""
    class_priors = {1.0: positive_rate, 0.0: 1 - positive_rate}

    def is_confident(view: str, label: float) -> Column:
        # Keep the threshold above the class prior so that predicting the base rate never counts as confident.
        return 1 - F.abs(label - F.col(f"scores.{view}_score")) >= max(
            min_confidence, (1 + class_priors[label]) / 2
        )

    view_label_pairs = list(product(VIEWS, class_priors))
    totals = scored.agg(
        *(F.count_if(is_confident(*pair)) for pair in view_label_pairs)
    ).first()
    samples = (
        sample_by_hash(
            scored.filter(is_confident(view, label)),
            round(max_docs * class_priors[label]),
            total,
        )
        .withColumns({"label": F.lit(label), "teacher": F.lit(view)})
        .drop("scores")
        for (view, label), total in zip(view_label_pairs, totals, strict=True)
    )
    pseudo_labels = union_by_name(samples).toArrow()
    return {
        view: pseudo_labels.filter(pc.field("teacher") == view).drop_columns("teacher")
        for view in VIEWS
    }


def _fit_model(
    config: CoTrainingConfig,
    train_sets: dict[str, pa.Table],
    holdout_set: pa.Table,
    pseudo_label_counts: tuple,
) -> QualityModel:
    y_holdout = holdout_set["label"].to_numpy()
    x_holdout = {view: _to_matrix(holdout_set[view].combine_chunks()) for view in VIEWS}
    views = {}
    for view, train_set in train_sets.items():
        features = _to_matrix(train_set[view].combine_chunks())
        basis = Ramps.of(features) if view == "content" else one_hot
        classifier = Logistic.fit(basis(features), train_set["label"].to_numpy())
        views[view] = ViewClassifier(
            basis,
            classifier,
            Logistic.fit(
                classifier.log_odds(basis(x_holdout[view]))[:, None], y_holdout
            ),
        )
    return QualityModel(
        config.metadata,
        views,
        Logistic.fit(_predict_view_log_odds(views, x_holdout), y_holdout),
        pseudo_label_counts,
    )


def _predict_view_log_odds(
    views: dict[str, ViewClassifier], features: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack([views[view].log_odds(features[view]) for view in VIEWS])


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), len(rows[0]))


def _extract_content_features(texts: pa.Array) -> pa.Array:
    batches = W.slice_batches([pa.record_batch({"text": texts})])
    features = np.concatenate(
        [text_features(batch["text"]) for batch in batches]
    ).astype(np.float32)
    return W.to_list_array(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    )
