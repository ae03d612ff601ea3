"""Prediction of the final outcome category of incidents that are still unresolved.

The model is a table of counts: for each cell of a feature combination (crime type,
first outcome and borough, then coarser combinations down to all incidents) the most
frequent final category among resolved incidents and its share.  An incident is
scored by the most specific cell with enough support.  Training and scoring are group
counts and equi-joins, so they run distributed at any size; the model holds at most
one row per cell of the feature domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions import month_of

# Feature combinations from the most specific to the least; the last has no feature.
BACKOFF_LEVELS: tuple[tuple[str, ...], ...] = (
    ("crime_type_id", "first_outcome_id", "borough_id"),
    ("crime_type_id", "first_outcome_id"),
    ("crime_type_id",),
    (),
)

UNRESOLVED_LABELS = ("none", "under investigation")


def outcome_features(incidents: DataFrame) -> DataFrame:
    """Incident facts with the feature columns the model may use."""
    return incidents.withColumn("crime_month", month_of("crime_date")).withColumn("_all", F.lit(0))


def is_unresolved(final_label_norm, final_id) -> F.Column:
    return (F.col(final_id) == 0) | F.col(final_label_norm).isin(*UNRESOLVED_LABELS)


def fit_outcome_model(train: DataFrame, label: str = "final_cat", levels: Sequence[tuple[str, ...]] = BACKOFF_LEVELS) -> list[DataFrame]:
    """One table per level: cell keys, predicted label, its count and the cell total."""
    models = []
    for level in levels:
        keys = list(level) or ["_all"]
        counts = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
        model = counts.groupBy(*keys).agg(
            F.max_by(F.col(label), F.struct(F.col("_n"), F.col(label))).alias("pred"),
            F.max("_n").alias("pred_n"),
            F.sum("_n").alias("total"),
        )
        models.append(model)
    return models


def predict_outcome(models: list[DataFrame], rows: DataFrame, classes: int = 3, min_support: int = 30,
                    levels: Sequence[tuple[str, ...]] = BACKOFF_LEVELS) -> DataFrame:
    """Score ``rows`` with the most specific cell holding at least ``min_support`` rows.

    ``probability`` is the predicted label's share in that cell, smoothed by one
    count per class.  The coarsest level always answers.
    """
    scored = rows
    preds, probs = [], []
    for i, (level, model) in enumerate(zip(levels, models)):
        keys = list(level) or ["_all"]
        renamed = model.select(*keys, F.col("pred").alias(f"_p{i}"), F.col("pred_n").alias(f"_c{i}"), F.col("total").alias(f"_t{i}"))
        scored = scored.join(renamed, keys, "left")
        use = F.col(f"_t{i}") >= (min_support if i < len(models) - 1 else 1)
        preds.append((use, F.col(f"_p{i}")))
        probs.append((use, (F.col(f"_c{i}") + 1) / (F.col(f"_t{i}") + classes)))
    pred = probs_expr = None
    for (use, p), (_, q) in zip(reversed(preds), reversed(probs)):
        pred = p if pred is None else F.when(use, p).otherwise(pred)
        probs_expr = q if probs_expr is None else F.when(use, q).otherwise(probs_expr)
    return scored.withColumn("pred_cat", pred).withColumn("probability", probs_expr.cast("double"))
