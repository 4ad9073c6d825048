"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only metadata features. In each round, both
score all unlabelled documents, and each one's most confident predictions become pseudo-labels for
the other. Finally, the two views are calibrated and combined on a held-out set of labels.

All scoring runs in Spark. Models are fitted on a sample bounded by :class:`CoTrainingSettings`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastwatch.llm.batches import to_matrix
from mastwatch.llm.corpus import stored
from mastwatch.llm.quality_views import CONTENT_WIDTH, METADATA_WIDTH
from mastwatch.operators.frames import extend, with_columns_no_pushdown, aggregate_by
from mastwatch.operators.joins import union_by_name

_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_STUDENT_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATE_EVERY = 4
_MIN_CALIBRATION_ROWS = 3


@dataclass(frozen=True)
class CoTrainingSettings:
    """Settings for co-training.

    Training uses at most ``max_labelled`` labelled documents, sampled by id hash. In each of
    ``exchanges`` rounds, a view produces at most ``per_exchange`` pseudo-labels, stratified by the
    labelled class distribution. Each must have a predicted probability of at least ``confidence``.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    penalty: float = 5.0


class LinearModel(NamedTuple):
    """A linear model that predicts the log odds of good quality."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def sql(self, features: str) -> str:
        weights = ", ".join(f"{weight!r}D" for weight in self.weights.tolist())
        terms = f"zip_with({features}, array({weights}), (x, weight) -> x * weight)"
        return (
            f"aggregate({terms}, {float(self.bias)!r}D, (total, term) -> total + term)"
        )


class QualityModel(NamedTuple):
    """The calibrated per-view models, the combined model and each view's pseudo-label count."""

    content: LinearModel
    metadata: LinearModel
    combined: LinearModel
    received: dict[str, int]


def train(
    views: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a quality model on ``views`` and ``labels`` (``doc_id``, ``quality``).

    ``views`` is scanned many times. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 0. If there are no labels, every document that has words scores 0.5.
    """
    views = views.filter("has_words").select("doc_id", *_WIDTHS)
    labels = labels.selectExpr("doc_id", "try_cast(quality AS double) AS label")
    labels = stored(
        aggregate_by(labels.filter("label IN (0, 1)"), ["doc_id"], label="min(label)")
    )
    shuffled_labels = labels.join(views, "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id")
    )
    labelled = views.join(
        F.broadcast(stored(shuffled_labels.limit(settings.max_labelled))), "doc_id"
    )
    labelled = labelled.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    is_holdout = np.arange(1, len(labelled) + 1) % _CALIBRATE_EVERY == 0
    train_set = labelled.filter(~is_holdout)
    holdout_set = labelled.filter(is_holdout)
    pseudo_labelled: dict[str, list[pa.Table]] = {view: [] for view in _WIDTHS}

    def fit_view(view: str) -> LinearModel:
        tables = [train_set, *pseudo_labelled[view]]
        features = np.vstack(
            [to_matrix(table[view], _WIDTHS[view]) for table in tables]
        )
        targets = np.concatenate([table["label"].to_numpy() for table in tables])
        sample_weight = np.where(
            np.arange(len(targets)) < len(train_set), 1, settings.pseudo_weight
        )
        return fit_logistic(features, targets, sample_weight, settings.penalty)

    # Cap each round at a quarter of the training set so pseudo-labels don't outweigh real labels.
    positive_rate = (train_set["label"].to_numpy().sum() + 1) / (len(train_set) + 2)
    per_round = min(settings.per_exchange, len(train_set) // 4)
    quotas = {
        1: round(per_round * positive_rate),
        0: round(per_round * (1 - positive_rate)),
    }
    classifiers = {view: fit_view(view) for view in _WIDTHS}
    labelled_ids = labels.select("doc_id")
    for _ in range(settings.exchanges if per_round else 0):
        pseudo_labels = _select_pseudo_labels(
            views, labelled_ids, classifiers, quotas, settings.confidence
        )
        new_examples = (
            views.join(F.broadcast(pseudo_labels), "doc_id").toArrow().sort_by("doc_id")
        )
        for view in _WIDTHS:
            pseudo_labelled[view].append(new_examples.filter(pc.field("pupil") == view))
        classifiers = {view: fit_view(view) for view in _WIDTHS}
        labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
    pseudo_label_counts = {
        view: sum(map(len, tables)) for view, tables in pseudo_labelled.items()
    }
    return QualityModel(*_calibrate(classifiers, holdout_set), pseudo_label_counts)


def score(views: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Predict the probability that each document is of good quality.

    Returns ``doc_id``, a score per view, the combined ``score`` and a ``keep`` flag. A document
    without words scores 0 and is never kept.
    """
    logits = with_columns_no_pushdown(
        views.select("doc_id", "has_words", *_WIDTHS),
        by_content=model.content.sql("content"),
        by_metadata=model.metadata.sql("metadata"),
    )

    def to_probability(logit: str) -> str:
        return f"if(has_words, (1 + tanh({logit} / 2)) / 2, 0D)"

    scored = logits.selectExpr(
        "doc_id",
        "has_words",
        f"{to_probability('by_content')} AS content_score",
        f"{to_probability('by_metadata')} AS metadata_score",
        f"{to_probability(model.combined.sql('array(by_content, by_metadata)'))} AS score",
    )
    return extend(scored, keep=f"has_words AND score >= {threshold}").drop("has_words")


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> LinearModel:
    """Fit a weighted logistic regression with an L2 penalty on standardised features."""
    if not len(targets):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    ridge = np.append(np.full(len(mean), penalty), 0.01)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            sample_weight @ (np.logaddexp(0, logits) - targets * logits)
            + ridge @ weights**2 / 2
        )

    weights, improvement = np.zeros(len(ridge)), np.inf
    while improvement > 1e-6:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (sample_weight * (probs - targets)) + ridge * weights
        hessian = (design.T * (sample_weight * probs * (1 - probs))) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss(weights)
        while (improvement := previous_loss - loss(weights - step)) < 0:
            step /= 2
        weights -= step
    return LinearModel(
        weights[:-1] / scale, weights[-1] - mean @ (weights[:-1] / scale)
    )


def _select_pseudo_labels(
    views: DataFrame,
    labelled_ids: DataFrame,
    classifiers: dict[str, LinearModel],
    quotas: dict[int, int],
    confidence: float,
) -> DataFrame:
    """Select each view's most confident predictions for documents not in ``labelled_ids``.

    The ``pupil`` column names the view that will be trained on each ``label``.
    """
    logits = views.selectExpr(
        "doc_id",
        *(f"{model.sql(view)} AS {view}" for view, model in classifiers.items()),
    )
    logits = stored(stored(logits).join(labelled_ids, "doc_id", "left_anti"))
    min_logit = np.log(confidence / (1 - confidence))
    selections = []
    for teacher, student in _STUDENT_VIEW.items():
        for label, quota in quotas.items():
            sign = 1 if label else -1
            # Skip documents for which the student confidently predicts the opposite class.
            confident = logits.filter(
                f"{sign} * {teacher} >= {min_logit} AND {sign} * {student} > {-min_logit}"
            )
            selected = confident.orderBy(F.desc(sign * F.col(teacher)), "doc_id").limit(
                quota
            )
            selections.append(
                selected.selectExpr(
                    "doc_id", f"'{student}' AS pupil", f"{label}D AS label"
                )
            )
    return stored(union_by_name(*selections))


def _calibrate(
    classifiers: dict[str, LinearModel], holdout_set: pa.Table
) -> tuple[LinearModel, LinearModel, LinearModel]:
    """Apply Platt scaling to each view's classifier and fit a model that combines the two.

    If either class has too few labels, fall back to averaging the uncalibrated log odds.
    """
    targets = holdout_set["label"].to_numpy()
    sample_weight = np.ones(len(holdout_set))
    if min(targets.sum(), (1 - targets).sum()) < _MIN_CALIBRATION_ROWS:
        return *classifiers.values(), LinearModel(np.full(2, 0.5), 0.0)
    calibrated, logits = [], []
    for view, model in classifiers.items():
        features = to_matrix(holdout_set[view], _WIDTHS[view])
        (slope,), intercept = fit_logistic(
            model(features)[:, None], targets, sample_weight, penalty=0.3
        )
        calibrated.append(
            LinearModel(model.weights * slope, model.bias * slope + intercept)
        )
        logits.append(calibrated[-1](features))
    return *calibrated, fit_logistic(
        np.column_stack(logits), targets, sample_weight, penalty=0.3
    )
