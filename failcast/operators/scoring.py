"""Applying a saved logistic model to feature rows, as native column expressions.

The model's few numbers become literals, so scoring is a projection inside
whole-stage code generation: no join, no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators.features import flag_expressions, model_inputs
from failcast.sources.bundles import ScoringModel


def _num(v: float | None):
    return F.lit(None if v is None else float(v)).cast("double")


def standardized(model: ScoringModel, inputs: Sequence[str] = schemas.MODEL_INPUTS) -> list:
    """``z_j = (x_j - center_j) / scale_j`` for the model inputs, in order.

    NULL when the input or a model value is missing, or the scale is 0.
    """
    return [F.try_divide(F.col(c).cast("double") - _num(m), _num(s))
            for c, m, s in zip(inputs, model.centers, model.scales)]


def margin(model: ScoringModel, inputs: Sequence[str] = schemas.MODEL_INPUTS):
    """Intercept plus the weighted sum of standardized inputs (NULL if any part is NULL)."""
    total = _num(model.intercept)
    for z, w in zip(standardized(model, inputs), model.weights):
        total = total + _num(w) * z
    return total


def with_prediction(features: DataFrame, model: ScoringModel, *, keep_raw: bool = False) -> DataFrame:
    """Add the filled model inputs, ``_margin``, ``PRED`` and ``prob_pos``.

    ``PRED`` is 1 when the margin is above 0, NULL when an input is missing.
    With ``keep_raw`` the unfilled inputs stay under their own names and the
    filled ones are only used for the margin.
    """
    filled = model_inputs(features)
    if keep_raw:
        tmp = [f"_x{i}" for i in range(len(filled))]
        out = features.select("*", *[e.alias(t) for e, t in zip(filled, tmp)])
        m = margin(model, tmp)
        out = out.withColumn("_margin", m).drop(*tmp)
    else:
        others = [c for c in features.columns if c not in schemas.MODEL_INPUTS]
        out = features.select(*others, *filled)
        out = out.withColumn("_margin", margin(model))
    return (out.withColumn("PRED", (F.col("_margin") > F.lit(0.0)).cast("int"))
            .withColumn("prob_pos", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_margin")))))


def with_each_model(features: DataFrame, models: Sequence[ScoringModel], keep: Sequence[str]) -> DataFrame:
    """One row per feature row and model: ``keep``, ``model_id``, ``PRED`` and ``prob_pos``.

    The features are read once.  Each model counts the flags by its own thresholds, so
    ``features`` needs the sensor columns beside the model inputs.
    """
    count = "N_equip_feats_abv_85_pct"
    flags = [sum((f.cast("int") for f in flag_expressions(m.thresholds, schemas.SENSORS)), F.lit(0)) for m in models]
    rows = features.select(*keep, *model_inputs(features),
                           *[f.alias(f"_flags_{i}") for i, f in enumerate(flags)])
    scores = [F.struct(F.lit(m.model_id).cast("long").alias("model_id"),
                       margin(m, [f"_flags_{i}" if c == count else c for c in schemas.MODEL_INPUTS]).alias("_margin"))
              for i, m in enumerate(models)]
    scores = F.array(*scores).cast("array<struct<model_id: bigint, _margin: double>>")  # typed without models too
    return rows.select(*keep, F.inline(scores)).select(
        *keep, "model_id", (F.col("_margin") > 0).cast("int").alias("PRED"),
        (1 / (1 + F.exp(-F.col("_margin")))).alias("prob_pos"))


def scaled_inputs(matrix: DataFrame, model: ScoringModel, id_col: str = "reading_id") -> DataFrame:
    """``id_col`` and ``z1``..``z7``: the model inputs standardized with the model's values."""
    zs = standardized(model)
    return matrix.select(id_col, *[z.alias(f"z{i + 1}") for i, z in enumerate(zs)])
