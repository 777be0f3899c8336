"""Train, save a bundle, load it from its folder alone, and score with it."""

import math

import numpy as np
from failcast.operators import features
from failcast.operators.scoring import with_prediction
from failcast.plans import readings
from failcast.sources import bundles


def test_scoring_without_fail_column(spark, small_dir):
    model = bundles.load_model(readings.read_table(spark, small_dir, "model_terms"), 2605020001)
    clean = readings.clean_readings(spark, small_dir)
    with_fail = with_prediction(features.build_features(clean, ["unit_id"], "cycle",
                                                        thresholds=model.thresholds), model)
    no_fail = with_prediction(features.build_features(clean.drop("fail"), ["unit_id"], "cycle",
                                                      thresholds=model.thresholds, label=False), model)
    a = {r["reading_id"]: r["PRED"] for r in with_fail.select("reading_id", "PRED").collect()}
    b = {r["reading_id"]: r["PRED"] for r in no_fail.select("reading_id", "PRED").collect()}
    assert a == b and "Verge_of_failing" not in no_fail.columns
