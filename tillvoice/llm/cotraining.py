"""Semi-supervised document classification by co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only metadata features; see ``views``. In each round both
score all unlabelled documents, and each one's most confident predictions become pseudo-labels for the other.
Both are calibrated on held-out ground-truth labels, which are also used to fit the model that combines them.

Feature extraction, scoring and the selection of confident documents run in Spark. Only model fitting runs on the
driver, on a bounded number of rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.documents import DOC_KEY
from tillvoice.llm.view_models import (
    LogisticModel,
    ViewModel,
    fit_logistic,
    fit_view_model,
)
from tillvoice.llm.views import VIEWS
from tillvoice.operators.frames import null_safe_join, union_by_name
from tillvoice.sources.scratch import materialised

# Every Nth labelled document is held out for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainedClassifier:
    """The per-view models, the model that combines them, and the number of pseudo-labels each view received."""

    models: Mapping[str, ViewModel]
    combination: LogisticModel
    pseudo_labels: Mapping[str, int]

    def score(self, views: DataFrame, name: str = "score") -> DataFrame:
        """Add the combined positive-class probability as ``name``, and each view's probability as ``<name>_<view>``.

        A classifier trained without labels returns 0.5 for every row.
        """
        view_cols = [f"{name}_{view}" for view in VIEWS]
        scored = views.withColumns(
            {
                col: _log_odds(self.models.get(view), view)
                for col, view in zip(view_cols, VIEWS)
            }
        )
        weighted = (
            float(weight) * F.col(col)
            for weight, col in zip(self.combination.weights, view_cols)
        )
        log_odds = {
            name: sum(weighted, F.lit(self.combination.bias)),
            **{col: F.col(col) for col in view_cols},
        }
        return scored.withColumns(
            {col: _sigmoid(logit) for col, logit in log_odds.items()}
        )


def co_train(
    views: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    max_labelled: int = 8_000,
    per_round: int = 400,
    min_confidence: float = 0.97,
) -> CoTrainedClassifier:
    """Train a classifier for the boolean ``label`` of each ``doc_id`` on the output of ``views.extract_feature_views``.

    Uses at most ``max_labelled`` labelled documents, sampled by hash. In each round, each view pseudo-labels at most
    ``per_round`` more, in the class proportions of the ground-truth labels. Their calibrated probability must reach
    ``min_confidence``, so an uninformative view produces no pseudo-labels. Texts are deduplicated, and confidence
    ties are broken by hash. Null labels, null ids and ids whose labels are evenly split are ignored.
    """
    majority_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg(F.col("label").cast("boolean").cast("int")).alias("ayes"))
        .filter(F.col("ayes") != 0.5)
        .select("doc_id", (F.col("ayes") > 0.5).alias("label"))
    )
    labelled = _deduplicate_by_text(
        views.select(*DOC_KEY).join(majority_labels, "doc_id")
    )
    sample = _collect_views(views, labelled.orderBy("text_hash").limit(max_labelled))
    if not sample.num_rows:
        return CoTrainedClassifier(
            {}, LogisticModel(np.zeros(len(VIEWS)), 0.0), dict.fromkeys(VIEWS, 0)
        )
    is_held_out = (
        np.arange(sample.num_rows) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    train_set = sample.filter(~is_held_out)
    calibration_set = sample.filter(is_held_out)

    def fit(view: str, pseudo_label_tables: list[pa.Table]) -> ViewModel:
        rows = pa.concat_tables(
            [train_set, *pseudo_label_tables], promote_options="default"
        )
        model = fit_view_model(rows[view].combine_chunks(), _extract_labels(rows))
        return model.calibrated(
            calibration_set[view].combine_chunks(), _extract_labels(calibration_set)
        )

    pseudo_labels_by_view: dict[str, list[pa.Table]] = {view: [] for view in VIEWS}
    models = {view: fit(view, []) for view in VIEWS}
    n_positive = round(per_round * _extract_labels(sample).mean())
    used_hashes = sample["text_hash"].to_numpy()
    for _ in range(rounds):
        scores = views.select(
            *DOC_KEY, *(_log_odds(models[view], view).alias(view) for view in VIEWS)
        )
        used_hashes_df = F.broadcast(
            views.sparkSession.createDataFrame(pa.table({"text_hash": used_hashes}))
        )
        candidates = scores.join(used_hashes_df, "text_hash", "left_anti").join(
            majority_labels, "doc_id", "left"
        )
        with materialised(
            _deduplicate_by_text(candidates.filter(F.isnull("label")).drop("label")),
            "view-scores",
        ) as unlabelled:
            pseudo_labelled = _collect_views(
                views,
                _select_most_confident(
                    unlabelled,
                    {True: n_positive, False: per_round - n_positive},
                    min_confidence,
                ),
            )
        if not pseudo_labelled.num_rows:
            break
        used_hashes = np.append(used_hashes, pseudo_labelled["text_hash"].to_numpy())
        for view in VIEWS:
            if (
                other_view_labels := pseudo_labelled.filter(pc.field("teacher") != view)
            ).num_rows:
                pseudo_labels_by_view[view].append(other_view_labels)
                models[view] = fit(view, pseudo_labels_by_view[view])
    counts = {
        view: sum(map(len, tables)) for view, tables in pseudo_labels_by_view.items()
    }
    return CoTrainedClassifier(
        models, _fit_view_combiner(models, calibration_set), counts
    )


def _log_odds(model: ViewModel | None, view: str) -> Column:
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def view_log_odds(features: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(features))

    return view_log_odds(view)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _extract_labels(rows: pa.Table) -> np.ndarray:
    return rows["label"].to_numpy().astype(bool)


def _deduplicate_by_text(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("text_hash")
        .agg(F.min(F.struct(*df.columns)).alias("first"))
        .select("first.*")
    )


def _select_most_confident(
    scores: DataFrame, limits: Mapping[bool, int], min_confidence: float
) -> DataFrame:
    """Select each view's most confident documents, with the predicted ``label`` and the view name as ``teacher``."""
    selections = []
    for view in VIEWS:
        for label, limit in limits.items():
            margin = F.col(view) if label else -F.col(view)
            top_k = (
                scores.filter(_sigmoid(margin) >= min_confidence)
                .orderBy(margin.desc(), "text_hash")
                .limit(limit)
            )
            selections.append(
                top_k.select(
                    *DOC_KEY, F.lit(label).alias("label"), F.lit(view).alias("teacher")
                )
            )
    return union_by_name(selections)


def _collect_views(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the feature views of a bounded number of selected rows to the driver, in a deterministic order."""
    joined = null_safe_join(views, F.broadcast(selected), DOC_KEY)
    deduplicated = joined.groupBy(*selected.columns).agg(
        F.min(F.struct(*VIEWS)).alias("views")
    )
    rows = deduplicated.select(*selected.columns, "views.*").toArrow()
    return rows.sort_by([("label", "ascending"), ("text_hash", "ascending")])


def _fit_view_combiner(
    models: Mapping[str, ViewModel], calibration_set: pa.Table
) -> LogisticModel:
    """Fit weights for the calibrated views, or use equal weights if the calibration set is missing a class."""
    labels = _extract_labels(calibration_set)
    if labels.all() or not labels.any():
        return LogisticModel(np.full(len(VIEWS), 1 / len(VIEWS)), 0.0)
    log_odds = np.column_stack(
        [
            models[view].log_odds(calibration_set[view].combine_chunks())
            for view in VIEWS
        ]
    )
    return fit_logistic(log_odds, labels, ridge=0.01)
