"""Scoring queries: apply a saved model to clean readings, and check or bundle models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast import schemas
from failcast.operators import features
from failcast.operators.scoring import scaled_inputs, with_prediction
from failcast.operators.series import rank_descending
from failcast.plans.readings import SERIES, curated_readings, model_input_matrix
from failcast.session import scratch_dir
from failcast.sources import bundles
from failcast.sources.outputs import publish
from failcast.sources.tables import read_table

# The deployed model the daily jobs score with.
DEFAULT_MODEL = 2605020001

SCORE_COLUMNS = ["reading_id", "unit_id", "cycle", schemas.LABEL, *schemas.MODEL_INPUTS, "PRED"]


def saved_model(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                with_medians: bool = False) -> bundles.ScoringModel:
    terms = read_table(spark, data_dir, "model_terms")
    medians = read_table(spark, data_dir, "model_medians") if with_medians else None
    return bundles.load_model(terms, model_id, medians)


def scored_features(clean: DataFrame, model: bundles.ScoringModel, *,
                    saved_medians: bool = False, keep_raw: bool = False) -> DataFrame:
    """Feature rows of ``clean`` with the model's flags, medians from the input (or saved), PRED."""
    kw = {}
    if saved_medians:
        spark = clean.sparkSession
        kw["median"] = model.global_median
        kw["medians"] = spark.createDataFrame(
            model.regime_medians, "preset_1 int, preset_2 int, median double")
    feats = features.build_features(clean, *SERIES, thresholds=model.thresholds, **kw)
    return with_prediction(feats, model, keep_raw=keep_raw)


def score_readings(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Daily scoring of every clean reading with a saved model."""
    model = saved_model(spark, data_dir, model_id)
    return scored_features(curated_readings(spark, data_dir), model).select(*SCORE_COLUMNS)


def score_readings_saved_medians(spark: SparkSession, data_dir: str,
                                 model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Daily scoring with the model's saved medians of the sensor total.

    As :func:`score_readings`, except that the overall and per-regime medians
    come from the model's saved medians instead of the scored input, so a day's
    predictions do not depend on which other readings arrived that day.
    """
    model = saved_model(spark, data_dir, model_id, with_medians=True)
    return (scored_features(curated_readings(spark, data_dir), model, saved_medians=True)
            .select(*SCORE_COLUMNS))


def predict_probability(spark: SparkSession, data_dir: str,
                        model_id: int = DEFAULT_MODEL) -> DataFrame:
    model = saved_model(spark, data_dir, model_id)
    out = scored_features(curated_readings(spark, data_dir), model)
    return out.select("reading_id", F.when(F.col("PRED").isNotNull(), F.col("prob_pos")).alias("prob_pos"))


def _scored_clean(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    model = saved_model(spark, data_dir, model_id)
    out = scored_features(curated_readings(spark, data_dir), model)
    return out.select("reading_id", "unit_id", "cycle", "read_at", "PRED",
                      F.when(F.col("PRED").isNotNull(), F.col("prob_pos")).alias("prob_pos"))


def failure_watchlist(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Units whose latest reading (largest cycle) is predicted to be on the verge of failing."""
    s = _scored_clean(spark, data_dir, model_id)
    latest = s.groupBy("unit_id").agg(
        F.max_by(F.struct("reading_id", "cycle", "read_at", "PRED", "prob_pos"), "cycle").alias("_l"))
    return (latest.where(F.col("_l.PRED") == 1)
            .select("unit_id", "_l.reading_id", "_l.cycle", "_l.read_at", "_l.prob_pos"))


def top_risk_readings(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                      k: int = 100) -> DataFrame:
    """The ``k`` readings with the highest probability (ties: smaller reading id first)."""
    s = _scored_clean(spark, data_dir, model_id).where(F.col("prob_pos").isNotNull())
    top = s.orderBy(F.col("prob_pos").desc(), F.col("reading_id").asc()).limit(k)
    w = Window.orderBy(F.col("prob_pos").desc(), F.col("reading_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "reading_id", "unit_id",
                      "cycle", "prob_pos")


def unit_risk_ranking(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Units ranked by the share of their scored readings predicted to be on the verge."""
    s = _scored_clean(spark, data_dir, model_id)
    per = s.groupBy("unit_id").agg(F.count("PRED").alias("n_scored"),
                                   F.count_if(F.col("PRED") == 1).alias("n_flagged"))
    per = per.withColumn("flagged_share", F.try_divide(F.col("n_flagged").cast("double"),
                                                       F.col("n_scored").cast("double")))
    # The unit table grows with the data, so the rank is computed from counts per
    # distinct share rather than by one window over all units.
    return rank_descending(per, "flagged_share", "risk_rank").select(
        "unit_id", "n_scored", "n_flagged", "flagged_share", "risk_rank")


def scaler_apply(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model = saved_model(spark, data_dir, model_id)
    return scaled_inputs(model_input_matrix(spark, data_dir), model)


def model_bundle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.model_checks(read_table(spark, data_dir, "model_terms"),
                                read_table(spark, data_dir, "model_medians"))


def model_bundle_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Save every model as its own bundle, then load the term rows back from the bundles alone."""
    root = root or scratch_dir(spark, "bundles")
    locations = bundles.save_bundles(read_table(spark, data_dir, "model_terms"),
                                     read_table(spark, data_dir, "model_medians"), root)
    loaded = [bundles.read_bundle(spark, loc)[0] for loc in locations]
    out = loaded[0]
    for df in loaded[1:]:
        out = out.unionByName(df)
    return out


def run_daily_scoring(spark: SparkSession, data_dir: str, out_path: str,
                      model_id: int = DEFAULT_MODEL, bundle: str | None = None) -> None:
    """Batch entry point: score the clean readings of ``data_dir`` and publish every column + PRED.

    The model comes from the ``model_terms`` table, or from the folder ``bundle``
    that a training run saved.  Missing derived values stay NULL.  Earlier predictions stay
    readable until the new ones are complete; :func:`failcast.sources.outputs.read_published` reads them.
    """
    if bundle:
        terms, _ = bundles.read_bundle(spark, bundle)
        model = bundles.load_model(terms, terms.select("model_id").first()[0])
    else:
        model = saved_model(spark, data_dir, model_id)
    scored = scored_features(curated_readings(spark, data_dir), model, keep_raw=True)
    publish(scored.drop("_margin"), out_path)
