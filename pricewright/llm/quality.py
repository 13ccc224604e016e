"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One classifier uses content features, and the other uses page metadata and layout features. In each
round, both score every unlabelled document and add high-confidence pseudo-labels to each other's
training set. Finally, both are calibrated on held-out labelled documents and combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import typed_literal, quoted
from pricewright.llm.arrays import list_array, struct_array
from pricewright.llm.documents import sample_labels, with_struct_fields
from pricewright.llm.linear import LinearModel, calibrate, fit_logistic, sigmoid
from pricewright.llm.quality_views import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    extract_content_features,
    extract_metadata_features,
)
from pricewright.llm.tasks import make_batch_udf
from pricewright.llm.words import WHITESPACE_TO_SPACE, Words
from pricewright.workspace import ScratchSpace

_VIEW_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_RIDGE_PENALTIES = (0.01, 1.0)
# Every fourth labelled document is held out for calibration.
_CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingOptions:
    """Options for co-training.

    ``metadata`` lists the page metadata columns. At most ``max_labelled`` labelled documents are
    used, and the rest are treated as unlabelled. In each of ``rounds`` iterations, each view
    produces about ``labels_per_round`` pseudo-labels, matching the true labels' class balance.
    They are sampled from all documents that the view predicts with at least ``min_confidence``.
    """

    metadata: tuple[str, ...] = ("lang", "source")
    max_labelled: int = 20_000
    rounds: int = 3
    labels_per_round: int = 1_000
    min_confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """The classifier and calibration of each view, and the weights that combine the views.

    ``n_pseudo_labels`` is the number of pseudo-labels each view received from the other.
    """

    metadata: tuple[str, ...]
    classifiers: Sequence[LinearModel]
    calibrations: Sequence[LinearModel]
    combination: LinearModel
    n_pseudo_labels: Sequence[int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``content_score``, ``metadata_score`` and their combined ``score``.

        Each is the probability that the document is high quality. A text with no words scores 0
        in all three. A null in a metadata column is treated as its own category.
        """
        return with_struct_fields(docs, self._scores())

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents whose combined score is at least ``threshold``, unchanged."""
        return docs.filter(self._scores()["score"] >= threshold)

    def _scores(self) -> Column:
        predict_log_odds = partial(
            _predict_log_odds, self.classifiers, self.calibrations
        )
        combination = self.combination

        def score_batch(texts: pa.Array, fields: pa.ListArray) -> pa.Array:
            words = Words(texts, WHITESPACE_TO_SPACE)
            log_odds = predict_log_odds(_compute_views(words, texts, fields))
            scores = sigmoid(np.column_stack([log_odds, combination.margins(log_odds)]))
            content, metadata, combined = scores.T * (words.counts > 0)
            return struct_array(
                content_score=content, metadata_score=metadata, score=combined
            )

        return_type = "content_score double, metadata_score double, score double"
        return make_batch_udf(score_batch, return_type)("text", _fields(self.metadata))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, options: CoTrainingOptions | None = None
) -> QualityModel:
    """Co-train on ``docs``, where ``labels`` gives a ``quality`` of 0 or 1 for some ``doc_id``s.

    Null and conflicting labels are ignored, and identical pages are deduplicated. If the labels
    contain only one class, every document is assigned to it. With no labels, every text that
    contains words scores 0.5.
    """
    options = options or CoTrainingOptions()
    sampled_labels = F.broadcast(
        sample_labels(docs, labels, "quality", options.max_labelled)
    )
    with ScratchSpace(docs.sparkSession, "quality-views") as scratch:
        pages = scratch.table(
            _featurize_documents(docs, options.metadata).join(
                sampled_labels, "doc_id", "left"
            )
        )
        labelled = _collect_pages(
            pages.filter(F.isnotnull("label")), ["label"], options.max_labelled
        )
        is_holdout = np.arange(len(labelled)) % _CALIBRATION_STEP == 0
        train = labelled.filter(~is_holdout)
        holdout = labelled.filter(is_holdout)

        train_sets = [train, train]
        classifiers = _fit_view_classifiers(train_sets)
        positive_rate = (_get_labels(train).sum() + 1) / (len(train) + 2)
        for round_idx in range(options.rounds):
            unlabelled = pages.filter(F.isnull("label"))
            pseudo_labelled = _sample_pseudo_labels(
                unlabelled, classifiers, positive_rate, round_idx, options
            )
            train_sets = [
                pa.concat_tables(pair)
                for pair in zip(train_sets, reversed(pseudo_labelled))
            ]
            classifiers = _fit_view_classifiers(train_sets)

    views = [_decode_view_matrix(holdout[name], name) for name in _VIEW_WIDTHS]
    y_true = _get_labels(holdout)
    calibrations = [
        calibrate(classifier.margins(view)[:, None], y_true)
        for classifier, view in zip(classifiers, views)
    ]
    combination = calibrate(_predict_log_odds(classifiers, calibrations, views), y_true)
    n_pseudo_labels = [len(train_set) - len(train) for train_set in train_sets]
    return QualityModel(
        options.metadata, classifiers, calibrations, combination, n_pseudo_labels
    )


def _featurize_documents(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Precompute both feature views of every document, so rounds need not reread the text."""

    def featurize_batch(texts: pa.Array, fields: pa.ListArray) -> list[tuple]:
        views = _compute_views(Words(texts, WHITESPACE_TO_SPACE), texts, fields)
        return [
            (content_row.tobytes(), metadata_row.tobytes())
            for content_row, metadata_row in zip(*views)
        ]

    featurize_udf = make_batch_udf(featurize_batch, "content binary, metadata binary")
    featurized = docs.select(
        "doc_id", featurize_udf("text", _fields(metadata)).alias("views")
    )
    return featurized.select("doc_id", "views.*")


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Sequence[LinearModel],
    positive_rate: float,
    round_idx: int,
    options: CoTrainingOptions,
) -> list[pa.Table]:
    """Return, for each view, a sample of its high-confidence documents with their pseudo-labels."""

    def predict_batch(*views: pa.Array) -> pa.Array:
        margins = [
            classifier.margins(_decode_view_matrix(view, name))
            for classifier, view, name in zip(classifiers, views, _VIEW_WIDTHS)
        ]
        return list_array(
            [len(views)] * len(views[0]), sigmoid(np.column_stack(margins)).ravel()
        )

    probability = F.col("chance")
    confident = (
        unlabelled.select(
            *_VIEW_WIDTHS,
            make_batch_udf(predict_batch, "array<double>")(*_VIEW_WIDTHS).alias(
                "chances"
            ),
        )
        .select(*_VIEW_WIDTHS, F.posexplode("chances").alias("teacher", "chance"))
        .filter(F.greatest(probability, 1 - probability) >= options.min_confidence)
        .withColumn("label", (probability >= 0.5).cast("int"))
    )
    sample_rates = np.zeros((len(_VIEW_WIDTHS), 2))
    for teacher, label, n_confident in (
        confident.groupBy("teacher", "label").count().collect()
    ):
        quota = math.ceil(
            options.labels_per_round * (positive_rate if label else 1 - positive_rate)
        )
        sample_rates[teacher, label] = quota / n_confident
    sample_rate = typed_literal(sample_rates.tolist(), "array<array<double>>")[
        F.col("teacher")
    ][F.col("label")]
    # Each round takes the next range of a deterministic hash, so it samples new documents.
    uniform_hash = F.pmod(F.xxhash64(*_VIEW_WIDTHS), F.lit(2**52)) / 2**52
    sampled = confident.filter(
        F.floor(F.try_divide(uniform_hash, sample_rate)) == round_idx
    )
    pseudo_labelled = _collect_pages(
        sampled, ["label", "teacher"], 2 * len(_VIEW_WIDTHS) * options.labels_per_round
    )
    teachers = pseudo_labelled["teacher"].to_numpy()
    return [
        pseudo_labelled.drop_columns("teacher").filter(teachers == view)
        for view in range(len(_VIEW_WIDTHS))
    ]


def _collect_pages(pages: DataFrame, columns: list[str], max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` distinct pages, in an order independent of partitioning."""
    distinct = pages.select(*_VIEW_WIDTHS, *columns).distinct()
    collected = (
        distinct.orderBy(F.xxhash64(*distinct.columns)).limit(max_rows).toArrow()
    )
    return pa.table(collected.columns, collected.column_names)


def _fit_view_classifiers(train_sets: Sequence[pa.Table]) -> list[LinearModel]:
    return [
        fit_logistic(
            _decode_view_matrix(train_set[name], name), _get_labels(train_set), ridge
        )
        for train_set, name, ridge in zip(train_sets, _VIEW_WIDTHS, _RIDGE_PENALTIES)
    ]


def _predict_log_odds(
    classifiers: Sequence[LinearModel],
    calibrations: Sequence[LinearModel],
    views: Sequence[np.ndarray],
) -> np.ndarray:
    return np.column_stack(
        [
            calibration.margins(classifier.margins(view)[:, None])
            for classifier, calibration, view in zip(classifiers, calibrations, views)
        ]
    )


def _compute_views(
    words: Words, texts: pa.Array, fields: pa.ListArray
) -> list[np.ndarray]:
    return [
        extract_content_features(words),
        extract_metadata_features(texts, words.counts, fields),
    ]


def _fields(metadata: Sequence[str]) -> Column:
    values = (F.col(quoted(name)).cast("string") for name in metadata)
    return F.array(*values).cast("array<string>")


def _decode_view_matrix(rows: pa.Array | pa.ChunkedArray, view_name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.float16).reshape(
        -1, _VIEW_WIDTHS[view_name]
    )


def _get_labels(pages: pa.Table) -> np.ndarray:
    return pages["label"].to_numpy()
