"""Monitoring queries against plain loops over the scored readings."""

import numpy as np
import pandas as pd
import pytest

from failcast.plans import monitoring, scoring
from failcast.plans.readings import clean_readings

MODEL = scoring.DEFAULT_MODEL


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    clean = clean_readings(spark, small_dir).select("reading_id", "read_at", "fail", "preset_1", "preset_2")
    rows = scoring.score_readings(spark, small_dir).join(clean, "reading_id")
    probability = scoring.predict_probability(spark, small_dir)
    return rows.join(probability, "reading_id").toPandas().sort_values(["unit_id", "cycle"])


def test_evaluation_of_a_model(spark, small_dir, scored, tmp_path):
    found = monitoring.evaluate_models_on_readings(spark, small_dir, str(tmp_path)).toPandas().set_index("model_id").loc[MODEL]
    known = scored.dropna(subset=["Verge_of_failing", "prob_pos"])
    label, flagged = known["Verge_of_failing"] == 1, known["PRED"] == 1
    assert found["n_rows"] == len(known)
    assert found[["tn", "fp", "fn", "tp"]].tolist() == [
        (~label & ~flagged).sum(), (~label & flagged).sum(), (label & ~flagged).sum(), (label & flagged).sum()]
    ranks = known["prob_pos"].rank()
    above = ranks[label].sum() - label.sum() * (label.sum() + 1) / 2
    assert found["auc"] == pytest.approx(above / (label.sum() * (~label).sum()))
    curves = spark.read.parquet(f"{tmp_path}/roc_curves")
    assert curves.where(f"model_id = {MODEL}").agg({"tpr": "max"}).first()[0] == 1.0


def test_warnings_before_failures(spark, small_dir, scored):
    want = {}
    for unit, rows in scored.groupby("unit_id"):
        run, before = [], False
        for r in rows.itertuples():
            failing = r.fail is True
            if failing and not before:
                want[unit, r.cycle] = (len(run), run[0] if run else None)
            run = [*run, r.read_at] if not failing and r.PRED == 1 else []
            before = failing
    found = monitoring.failure_warning_lead(spark, small_dir).toPandas()
    per_model = found.groupby("model_id").size()
    assert (per_model == len(want)).all()
    mine = found[found["model_id"] == MODEL]
    got = {(r.unit_id, r.start_cycle): (r.lead_readings, None if pd.isna(r.warned_at) else r.warned_at)
           for r in mine.itertuples()}
    assert got == want and any(n for n, _ in want.values())


def test_drift_of_an_input(spark, small_dir, scored):
    found = monitoring.feature_drift_by_month(spark, small_dir).toPandas()
    assert (found.groupby("feature")["n_readings"].sum() == len(scored)).all()
    model = scoring.saved_model(spark, small_dir)
    z = (scored["Sum_of_variables"] - model.centers[0]) / model.scales[0]
    month = scored["read_at"].dt.to_period("M").dt.to_timestamp().dt.date
    keys = [month, scored["preset_1"].fillna(-1), scored["preset_2"].fillna(-1)]
    want = {k: (len(g), g.mean(), g.std(ddof=0), *np.quantile(g, [0.05, 0.5, 0.95])) for k, g in z.groupby(keys)}
    rows = found[found["feature"] == "Sum_of_variables"].fillna({"preset_1": -1, "preset_2": -1})
    assert len(rows) == len(want)
    for r in rows.itertuples():
        assert (r.n_readings, r.mean_z, r.std_z, r.p05_z, r.p50_z, r.p95_z) == pytest.approx(
            want[r.month, r.preset_1, r.preset_2], abs=1e-9)
