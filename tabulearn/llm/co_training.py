"""A document quality classifier trained with co-training.

One classifier uses document content and the other uses page metadata. In each round, both score
every unlabelled document, and each one's most confident predictions become pseudo-labels for the
other. Finally, each view is calibrated on held-out ground-truth labels, and the two calibrated
log odds are combined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulearn.llm.batches import apply_arrow_udf, struct_array, with_struct_fields
from tabulearn.llm.linear import LinearModel, fit_logistic, sigmoid
from tabulearn.llm.views import PACKED_VIEWS_TYPE, VIEWS, describe, unpack, view_inputs
from tabulearn.runtime import persist_as_parquet

_SCORES_TYPE = pa.struct(
    {f"{name}_score": pa.float64() for name in (*VIEWS, "quality")}
)
_PSEUDO_LABEL_SCHEMA = (
    "pupil string, label int, confidence double, digest bigint, features binary"
)
# Pre-rank pseudo-label candidates in this many buckets so that no single task receives them all.
_RANKING_GROUPS = 128


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are sampled by hash; the rest are treated as
    unlabelled. In each of the ``exchanges`` rounds, a view pseudo-labels its ``per_exchange`` most
    confident predictions with probability at least ``min_confidence``, stratified by class.
    Pseudo-labelled rows have sample weight ``pseudo_weight`` relative to labelled rows.
    Calibration uses ``folds`` cross-validation folds.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    per_exchange: int = 500
    min_confidence: float = 0.9
    pseudo_weight: float = 0.3
    penalty: float = 0.05
    folds: int = 4


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers and the ensemble weights that combine them.

    ``pseudo_labels`` counts the pseudo-labelled rows each view received from the other. A model
    with no views is untrained.
    """

    categories: tuple[str, ...]
    views: dict[str, LinearModel]
    combination: LinearModel | None
    pseudo_labels: dict[str, int]

    def score(
        self, documents: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, ``quality_score`` and ``kept``.

        Scores are probabilities of good quality, computed from the full text without a shuffle.
        ``kept`` is true if the quality score is at least ``threshold``. An untrained model scores
        0.5. Null text is treated as empty. Duplicate rows and other columns are preserved, but
        existing columns with these four names are replaced. Empty input returns an empty DataFrame.
        """

        def score_batch(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            if not self.views:
                return struct_array(
                    np.full((len(_SCORES_TYPE), len(texts)), 0.5), _SCORES_TYPE
                )
            packed_views = describe(texts, buckets)
            logits = [
                self.views[view].log_odds(unpack(packed_views.field(view)))
                for view in VIEWS
            ]
            logits.append(self.combination.log_odds(np.column_stack(logits)))
            return struct_array(sigmoid(np.array(logits)), _SCORES_TYPE)

        scores = apply_arrow_udf(
            lambda: score_batch, _SCORES_TYPE, *view_inputs(text, self.categories)
        )
        meets_threshold = F.col("quality_score") >= threshold
        return with_struct_fields(documents, scores).withColumn("kept", meets_threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    categories: Sequence[str] = ("source", "lang"),
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a quality model, given ``labels`` marking some documents as good (1) or bad (0).

    The texts are scanned once and their features are persisted. Only a bounded training set is
    collected to the driver. Labels are ignored if they are not 0 or 1, conflict with each other,
    or have a null or unmatched key. Documents with identical features are deduplicated. If either
    class has no examples, as with empty input, the model is untrained and keeps every document.
    """
    categories = tuple(categories)
    views = apply_arrow_udf(
        lambda: describe, PACKED_VIEWS_TYPE, *view_inputs(text, categories)
    )
    features_df = persist_as_parquet(
        documents.select(F.col(key).alias("id"), views.alias("views"))
        .select("id", "views.*")
        .withColumn("digest", F.xxhash64(*VIEWS)),
        "views",
    )
    labels_df = labels.select(
        F.col(key).alias("id"), F.col(label).try_cast("double").alias("label")
    )
    sample = _sample_labelled_rows(features_df, labels_df, settings.max_labelled)
    y_true = sample["label"].to_numpy()
    if len(set(y_true)) < 2:
        return QualityModel(categories, {}, None, dict.fromkeys(VIEWS, 0))

    train_sets = {
        view: _ViewTrainingSet(unpack(sample[view]), y_true, settings) for view in VIEWS
    }
    used_digests = sample["digest"].to_numpy()
    positive_quota = round(settings.per_exchange * y_true.mean())
    quotas = (max(1, settings.per_exchange - positive_quota), max(1, positive_quota))
    for _ in range(settings.exchanges):
        models = {view: train_set.fit() for view, train_set in train_sets.items()}
        pseudo_labels = _select_pseudo_labels(
            features_df, models, used_digests, quotas, settings.min_confidence
        )
        if not pseudo_labels.num_rows:
            break
        for view, train_set in train_sets.items():
            train_set.learn(pseudo_labels.filter(pc.field("pupil") == view))
        used_digests = np.append(used_digests, pseudo_labels["digest"].to_numpy())

    calibrated = {
        view: train_set.calibrated() for view, train_set in train_sets.items()
    }
    held_out_logits = np.column_stack([logits for _, logits in calibrated.values()])
    return QualityModel(
        categories,
        {view: model for view, (model, _) in calibrated.items()},
        fit_logistic(held_out_logits, y_true, penalty=4.0, prior_weight=1 / len(VIEWS)),
        {
            view: len(train_set.labels) - len(y_true)
            for view, train_set in train_sets.items()
        },
    )


class _ViewTrainingSet:
    """Training data for one view: labelled rows, then rows pseudo-labelled by the other view."""

    def __init__(
        self, features: np.ndarray, y_true: np.ndarray, settings: CoTrainingSettings
    ):
        self.features = features
        self.labels = y_true
        self.truth = y_true
        self.settings = settings

    def learn(self, pseudo_labels: pa.Table) -> None:
        if pseudo_labels.num_rows:
            self.features = np.vstack(
                [self.features, unpack(pseudo_labels["features"])]
            )
            self.labels = np.append(self.labels, pseudo_labels["label"].to_numpy())

    def fit(self, held_out_mask: np.ndarray | None = None) -> LinearModel:
        sample_weights = np.full(len(self.labels), self.settings.pseudo_weight)
        sample_weights[: len(self.truth)] = (
            1.0 if held_out_mask is None else ~held_out_mask
        )
        return fit_logistic(
            self.features, self.labels, self.settings.penalty, sample_weights
        )

    def calibrated(self) -> tuple[LinearModel, np.ndarray]:
        """Return the model after Platt scaling, and the labelled rows' out-of-fold log odds."""
        fold_ids = (
            np.argsort(np.argsort(self.truth, kind="stable")) % self.settings.folds
        )
        logits = np.zeros((len(self.truth), 1))
        for fold in np.unique(fold_ids):
            rows = np.flatnonzero(fold_ids == fold)
            logits[rows, 0] = self.fit(fold_ids == fold).log_odds(self.features[rows])
        calibrator = fit_logistic(logits, self.truth, penalty=4.0, prior_weight=1.0)
        model = self.fit()
        slope = float(calibrator.weights[0])
        scaled = LinearModel(
            slope * model.weights, slope * model.intercept + calibrator.intercept
        )
        return scaled, calibrator.log_odds(logits)


def _sample_labelled_rows(
    features_df: DataFrame, labels_df: DataFrame, limit: int
) -> pa.Table:
    """Sample labelled rows on a narrow projection so that only sampled features are shuffled."""
    sampled_labels = (
        features_df.select("id", "digest")
        .distinct()
        .join(labels_df.filter(F.col("label").isin(0, 1)).distinct(), "id")
        .groupBy("digest")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .select("digest", "label")
        .orderBy("digest")
        .limit(limit)
    )
    sample_df = features_df.drop("id").join(F.broadcast(sampled_labels), "digest")
    return sample_df.distinct().toArrow().sort_by("digest")


def _select_pseudo_labels(
    features_df: DataFrame,
    models: dict[str, LinearModel],
    used_digests: np.ndarray,
    quotas: tuple[int, int],
    min_confidence: float,
) -> pa.Table:
    """Score unused documents and return each view's top predictions per class for the other."""

    def generate_candidates(batches):
        top_rows = {}
        for batch in batches:
            batch = batch.filter(~np.isin(batch["digest"].to_numpy(), used_digests))
            for teacher, student in (VIEWS, VIEWS[::-1]) if batch.num_rows else ():
                logits = models[teacher].log_odds(unpack(batch[teacher]))
                for label, confidence in enumerate((-logits, logits)):
                    # Round off floating-point noise between duplicates in different batches.
                    rows = pa.table(
                        [confidence.round(3), batch["digest"], batch[student]],
                        ["confidence", "digest", "features"],
                    ).filter(sigmoid(confidence) >= min_confidence)
                    rows = pa.concat_tables(
                        [top_rows.get((student, label), rows[:0]), rows]
                    )
                    top_rows[student, label] = _top_by_confidence(rows, quotas[label])
        for (student, label), rows in top_rows.items():
            rows = rows.add_column(
                0, "label", pa.repeat(pa.scalar(label, pa.int32()), len(rows))
            )
            yield from rows.add_column(
                0, "pupil", pa.repeat(student, len(rows))
            ).to_batches()

    sort_cols = F.desc("confidence"), "digest"
    bucket_window = Window.partitionBy(
        "pupil", "label", F.pmod("digest", _RANKING_GROUPS)
    )
    candidates = persist_as_parquet(
        features_df.drop("id")
        .mapInArrow(generate_candidates, _PSEUDO_LABEL_SCHEMA)
        .groupBy("pupil", "label", "digest", "features")
        .agg(F.max("confidence").alias("confidence"))
        .withColumn("rank", F.row_number().over(bucket_window.orderBy(*sort_cols)))
        .filter(F.col("rank") <= max(quotas)),
        "proposals",
    )
    top_candidates = [
        candidates.filter((F.col("pupil") == student) & (F.col("label") == label))
        .select("pupil", "digest", "confidence")
        .orderBy(*sort_cols)
        .limit(quota)
        for student in VIEWS
        for label, quota in enumerate(quotas)
    ]
    selected = F.broadcast(reduce(DataFrame.union, top_candidates))
    return (
        candidates.join(selected, ["pupil", "digest"], "left_semi")
        .toArrow()
        .sort_by("digest")
    )


def _top_by_confidence(rows: pa.Table, limit: int) -> pa.Table:
    unique_indices = np.unique(rows["digest"].to_numpy(), return_index=True)[1]
    order = np.argsort(-rows["confidence"].to_numpy()[unique_indices], kind="stable")
    return rows.take(unique_indices[order[:limit]])
