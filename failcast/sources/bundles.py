"""Saved models: term tables, validation, and self-contained bundles.

A model is a handful of small rows: 7 ``feature`` rows (name, position,
center, scale, weight), one ``intercept`` row (weight) and one ``threshold``
row per sensor, plus its saved medians of the sensor total (one overall row
with both presets NULL and one per regime).  A bundle is a folder holding a
model's ``terms`` and ``medians`` tables as Parquet, so it can be loaded from
its location alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import schemas
from failcast.sources.tables import check_schema


class InvalidModel(ValueError):
    """A model's terms do not describe a usable scorer."""


@dataclass
class ScoringModel:
    model_id: int
    centers: list[float | None]
    scales: list[float | None]
    weights: list[float | None]
    intercept: float | None
    thresholds: dict[str, float | None]
    global_median: float | None = None
    regime_medians: list[tuple[int, int, float]] = field(default_factory=list)


def model_checks(terms: DataFrame, medians: DataFrame) -> DataFrame:
    """Per model: feature rows, their positions and names, intercepts, thresholds, medians."""
    expected = F.create_map(*[x for i, n in enumerate(schemas.MODEL_INPUTS)
                              for x in (F.lit(i + 1), F.lit(n))])
    is_feat = F.col("kind") == F.lit("feature")
    per = terms.groupBy("model_id").agg(
        F.count_if(is_feat).alias("n_features"),
        F.count_distinct(F.when(is_feat, F.col("position"))).alias("_npos"),
        F.count_if(is_feat & F.col("position").between(1, 7)
                   & (F.element_at(expected, F.col("position")) == F.col("name"))).alias("_nok"),
        F.count_if(F.col("kind") == F.lit("intercept")).alias("n_intercepts"),
        F.count_if((F.col("kind") == F.lit("threshold"))
                   & F.col("name").isin(*schemas.SENSORS)).alias("n_thresholds"))
    has_med = (medians.where(F.col("preset_1").isNull() & F.col("preset_2").isNull())
               .select("model_id").distinct().withColumn("has_medians", F.lit(True)))
    out = per.join(has_med, "model_id", "left")
    positions_ok = ((F.col("n_features") == 7) & (F.col("_npos") == 7) & (F.col("_nok") == 7))
    return out.select(
        "model_id", "n_features", positions_ok.alias("positions_ok"), "n_intercepts",
        "n_thresholds", F.coalesce("has_medians", F.lit(False)).alias("has_medians")
    ).withColumn("usable", F.col("positions_ok") & (F.col("n_intercepts") == 1)
                 & (F.col("n_thresholds") == 6) & F.col("has_medians"))


def load_model(terms: DataFrame, model_id: int, medians: DataFrame | None = None) -> ScoringModel:
    """Collect one model's terms (a few rows) and refuse it unless it is complete.

    The terms must hold exactly 7 feature rows at positions 1-7 named as the
    model inputs, one intercept and one threshold for each of the 6 sensors.
    """
    # Rows equal in (kind, name) are copies of one term; keep one.
    rows = terms.where(F.col("model_id") == F.lit(model_id)).dropDuplicates(["kind", "name"]).collect()
    feats = sorted((r for r in rows if r["kind"] == "feature"), key=lambda r: r["position"] or 0)
    inters = [r for r in rows if r["kind"] == "intercept"]
    ths = {r["name"]: r["threshold"] for r in rows if r["kind"] == "threshold"}
    names = [r["name"] for r in feats]
    if names != schemas.MODEL_INPUTS or [r["position"] for r in feats] != list(range(1, 8)):
        raise InvalidModel(f"model {model_id}: feature rows {names} are not the 7 model inputs")
    if len(inters) != 1:
        raise InvalidModel(f"model {model_id}: {len(inters)} intercept rows")
    if sorted(ths) != sorted(schemas.SENSORS):
        raise InvalidModel(f"model {model_id}: thresholds for {sorted(ths)}")
    # Missing values are kept: a NULL center, scale or weight makes the margin NULL.
    model = ScoringModel(model_id, [r["center"] for r in feats], [r["scale"] for r in feats],
                         [r["weight"] for r in feats], inters[0]["weight"], ths)
    if medians is not None:
        saved = medians.where(F.col("model_id") == F.lit(model_id))
        by_regime = {}
        for r in saved.select("preset_1", "preset_2", "median_total").distinct().collect():
            regime = (r["preset_1"], r["preset_2"])
            if regime in by_regime:
                raise InvalidModel(f"model {model_id}: two different medians for regime {regime}")
            by_regime[regime] = r["median_total"]
        model.global_median = by_regime.pop((None, None), None)
        if model.global_median is None:
            raise InvalidModel(f"model {model_id}: no saved median over all readings")
        model.regime_medians = [(*regime, median) for regime, median in by_regime.items() if None not in regime]
    return model


def complete_models(terms: DataFrame) -> list[ScoringModel]:
    """The models that can score: every term is there and has its values, and no scale is 0.

    A model is a few rows, and their ids are collected.
    """
    models = []
    for row in terms.select("model_id").distinct().orderBy("model_id").collect():
        try:
            model = load_model(terms, row["model_id"])
        except InvalidModel:
            continue
        values = [*model.centers, *model.scales, *model.weights, model.intercept, *model.thresholds.values()]
        if None not in values and 0 not in model.scales:
            models.append(model)
    return models


def save_bundles(terms: DataFrame, medians: DataFrame, root: str) -> list[str]:
    """Write one bundle folder per model id under ``root``; returns their locations.

    Each folder holds only that model's rows, so a bundle can be copied or
    loaded on its own.  The number of models is small (their ids are collected).
    """
    ids = [r["model_id"] for r in terms.select("model_id").distinct().orderBy("model_id").collect()]
    out = []
    for mid in ids:
        loc = f"{root.rstrip('/')}/model_id={mid}"
        terms.where(F.col("model_id") == F.lit(mid)).coalesce(1).write.mode("overwrite").parquet(f"{loc}/terms")
        medians.where(F.col("model_id") == F.lit(mid)).coalesce(1).write.mode("overwrite").parquet(f"{loc}/medians")
        out.append(loc)
    return out


def read_bundle(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Load a bundle's terms and medians from its folder, checking their schemas."""
    terms = check_schema(spark.read.schema(schemas.MODEL_TERMS).parquet(f"{location}/terms"),
                         schemas.MODEL_TERMS, "bundle terms")
    medians = check_schema(spark.read.schema(schemas.MODEL_MEDIANS).parquet(f"{location}/medians"),
                           schemas.MODEL_MEDIANS, "bundle medians")
    return terms, medians
