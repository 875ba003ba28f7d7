"""Train a document quality classifier with co-training (Blum and Mitchell, 1998).

One classifier uses the text and the other uses page metadata. In each round, both score all
unlabelled documents, and each passes its most confident predictions to the other as pseudo-labels.
The pseudo-label set grows and is reselected every round, so early errors do not persist. The two
classifiers are then calibrated and blended on held-out labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import Batches, Columns, map_batches, map_stream
from orderloom.llm.logistic import LinearModel, fit_dense, sigmoid
from orderloom.llm.sampling import bounded_sample, deduplicate_labels
from orderloom.llm.views import build_document_views, unpack_view
from orderloom.scratch import materialize

_STUDENT_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATION_SHARE = 4
_RIDGE = 10.0
_CALIBRATION_RIDGE = 0.1
_MIN_STD = 0.05
_RANKING_SALTS = 64


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which also bound the training set size.

    At most ``max_labelled`` labels are used. Each of the ``exchanges`` rounds selects ``picks`` more
    pseudo-labels per view and class than the previous one. Duplicate texts count only once.
    """

    fields: Sequence[str] = ("lang", "source")
    max_labelled: int = 20_000
    exchanges: int = 3
    picks: int = 200
    min_confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their blend, and the pseudo-labels each was trained on."""

    views: dict[str, LinearModel]
    blend: LinearModel
    pseudo_labels: dict[str, dict[int, int]]

    def score(self, views: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``content_score`` and ``metadata_score`` for each row."""
        schema = (
            "doc_id long, score double, content_score double, metadata_score double"
        )
        return map_batches(
            views.select("doc_id", *self.views), self._score_batch, schema
        )

    def _score_batch(self, batch: pa.RecordBatch) -> Columns:
        logits = _logits(self.views, batch)
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(self.blend.logits(np.column_stack(list(logits.values())))),
            **{f"{view}_score": sigmoid(values) for view, values in logits.items()},
        }


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Predict the probability that each document is high quality, as in ``QualityModel.score``.

    ``docs`` needs ``doc_id``, ``text`` and the columns in ``config.fields``; others are ignored.
    ``labels`` has ``doc_id`` and ``label``, where 1 means high quality. Null labels are ignored, and
    conflicting labels resolve to 1. Every input row produces one output row, regardless of text
    length. A null text is treated as empty, a null field is a distinct value, and duplicate rows and
    null ids are scored normally. Without labels every score is 0.5. Empty input produces no rows.

    Labelled examples are deduplicated by text. Pseudo-label ties are broken by the smaller id.
    """
    views = build_labelled_views(docs, labels, config.fields)
    return co_train(views, config).score(views)


def build_labelled_views(
    docs: DataFrame, labels: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Materialize compact feature views in one scan of the texts, left-joined with ``label``."""
    return materialize(
        build_document_views(docs, fields).join(
            deduplicate_labels(labels), "doc_id", "left"
        )
    )


def co_train(
    views: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train a quality model on the output of ``build_labelled_views``."""
    first = F.min(F.struct("doc_id", "metadata")).alias("first")
    labelled = views.dropna(subset="label")
    by_content = labelled.groupBy("content").agg(first, F.max("label").alias("label"))
    deduplicated = materialize(by_content.select("first.*", "content", "label"))
    sort_keys = [(name, "ascending") for name in ("label", "doc_id", "content")]
    sample = (
        bounded_sample(deduplicated, "doc_id", config.max_labelled)
        .toArrow()
        .sort_by(sort_keys)
    )
    is_holdout = np.arange(1, len(sample) + 1) % _CALIBRATION_SHARE == 0
    train = sample.filter(~is_holdout)
    examples = {
        view: pa.table(
            [train["doc_id"], train["label"], train[view]], ["doc_id", "label", "view"]
        )
        for view in _STUDENT_VIEW
    }
    models = {view: _fit_view(view, rows) for view, rows in examples.items()}

    unlabelled = views.where(F.col("label").isNull() & F.col("doc_id").isNotNull())
    pseudo_labels: dict[str, dict[int, int]] = {view: {} for view in _STUDENT_VIEW}
    for round_num in range(1, config.exchanges + 1):
        selected = _select_pseudo_labels(
            unlabelled, models, round_num * config.picks, config.min_confidence
        )
        for view in _STUDENT_VIEW:
            pseudo_rows = selected.filter(pc.field("pupil") == view).select(
                ["doc_id", "label", "view"]
            )
            pseudo_labels[view] = dict(
                zip(pseudo_rows["doc_id"].to_pylist(), pseudo_rows["label"].to_pylist())
            )
            models[view] = _fit_view(
                view, pa.concat_tables([examples[view], pseudo_rows])
            )
    return QualityModel(*_calibrate(models, sample.filter(is_holdout)), pseudo_labels)


def _fit_view(view: str, examples: pa.Table) -> LinearModel:
    features = unpack_view(view, examples["view"].combine_chunks())
    if not len(features):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), _MIN_STD)
    features -= mean
    features /= std
    fitted = fit_dense(features, examples["label"].to_numpy(), _RIDGE)
    weights = fitted.weights / std
    return LinearModel(weights, fitted.bias - weights @ mean)


def _calibrate(
    models: dict[str, LinearModel], holdout: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Calibrate each view with Platt scaling, then fit the weights that blend their logits."""
    labels = holdout["label"].to_numpy()
    calibrated = {}
    blend_features = []
    for view, model in models.items():
        logits = model.logits(unpack_view(view, holdout[view].combine_chunks()))[
            :, None
        ]
        calibrator = fit_dense(logits, labels, _CALIBRATION_RIDGE)
        slope = calibrator.weights[0]
        calibrated[view] = LinearModel(
            slope * model.weights, slope * model.bias + calibrator.bias
        )
        blend_features.append(calibrator.logits(logits))
    return calibrated, fit_dense(
        np.column_stack(blend_features), labels, _CALIBRATION_RIDGE
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    count: int,
    min_confidence: float,
) -> pa.Table:
    """Select the top ``count`` distinct texts per view and class, by the other view's confidence.

    Rows are deduplicated by content view, regardless of metadata, keeping the most confident row.
    """
    candidates = map_stream(
        unlabelled,
        partial(_top_candidates_per_partition, models, count, min_confidence),
        "pupil string, label int, margin double, doc_id long, view binary, content binary",
    ).withColumn("salt", F.xxhash64("doc_id") % _RANKING_SALTS)
    for partition_cols, limit in ((["content"], 1), (["salt"], count), ([], count)):
        window = Window.partitionBy("pupil", "label", *partition_cols)
        rank = F.row_number().over(window.orderBy(F.desc("margin"), "doc_id"))
        candidates = candidates.withColumn("place", rank).where(F.col("place") <= limit)
    return candidates.toArrow().sort_by("doc_id")


def _top_candidates_per_partition(
    models: dict[str, LinearModel], count: int, min_confidence: float, batches: Batches
) -> Iterator[Columns]:
    """Yield a partition's top ``count`` candidates per view and class, deduplicated by content."""
    top_candidates: dict[tuple[str, int], pa.RecordBatch] = {}
    for batch in batches:
        for teacher, logits in _logits(models, batch).items():
            student = _STUDENT_VIEW[teacher]
            columns = {
                "doc_id": batch["doc_id"],
                "view": batch[student],
                "content": batch["content"],
            }
            for label, margins in enumerate((-logits, logits)):
                rows = pa.record_batch({"margin": margins.round(9), **columns})
                rows = rows.filter(sigmoid(margins) >= min_confidence)
                rows = pa.concat_batches(
                    [top_candidates.get((student, label), rows[:0]), rows]
                )
                ranked = rows.sort_by(
                    [("margin", "descending"), ("doc_id", "ascending")]
                )
                first_indices = pc.index_in(
                    ranked["content"].unique(), ranked["content"]
                )
                top_candidates[student, label] = ranked.take(
                    first_indices.sort()[:count]
                )
    for (student, label), rows in top_candidates.items():
        yield {
            "pupil": [student] * len(rows),
            "label": [label] * len(rows),
            **rows.to_pydict(),
        }


def _logits(
    models: dict[str, LinearModel], batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    return {
        view: model.logits(unpack_view(view, batch[view]))
        for view, model in models.items()
    }
