"""Batch jobs that write their results, for scheduled runs.

Each takes the folder holding the input tables and an output location:

* ``curate``: the curated readings (one current row per unit and cycle) and,
  next to them, the data-quality report per source workbook;
* ``features``: every input column of the curated readings plus every derived
  feature column;
* ``score``: every input and derived column plus ``PRED`` for a saved model,
  from the tables or from the bundle folder of a training run, published as a new version;
* ``score_files``: the same for the ``.xlsx`` files that arrived in a folder since the run of the day before;
* ``ingest``: rows of the usable workbooks and the quarantine list, from the table or
  from a folder of ``.xlsx`` files;
* ``train``: the monthly training job on the tables or on a folder of ``.xlsx`` files, writing a model bundle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from failcast.operators import cleaning, features
from failcast.plans import arrivals, readings, scoring, training, workbooks


def curate(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    raw = readings.raw_readings(spark, data_dir)
    clean = cleaning.clean_readings(raw)
    clean.write.mode("overwrite").parquet(f"{out_dir}/curated_readings")
    curated = spark.read.parquet(f"{out_dir}/curated_readings")
    report = cleaning.quality_report(raw, curated, readings.read_table(spark, data_dir, "presets"))
    report.write.mode("overwrite").parquet(f"{out_dir}/reading_quality_report")


def feature_table(spark: SparkSession, data_dir: str, out_path: str) -> None:
    clean = readings.curated_readings(spark, data_dir)
    features.build_features(clean, *readings.SERIES).write.mode("overwrite").parquet(out_path)


def score(spark: SparkSession, data_dir: str, out_path: str,
          model_id: int = scoring.DEFAULT_MODEL, bundle: str | None = None) -> None:
    scoring.run_daily_scoring(spark, data_dir, out_path, model_id, bundle)


def score_files(spark: SparkSession, data_dir: str, out_dir: str, folder: str, day: datetime.date | None = None,
                model_id: int = scoring.DEFAULT_MODEL) -> None:
    arrivals.score_folder(spark, folder, scoring.saved_model(spark, data_dir, model_id), out_dir, day)


def ingest(spark: SparkSession, data_dir: str, out_dir: str, folder: str | None = None) -> None:
    workbooks.run_workbook_ingest(spark, data_dir, out_dir, folder)


def train(spark: SparkSession, data_dir: str, out_dir: str, model_id: int = 0, folder: str | None = None) -> None:
    metrics = (training.train_from_folder(spark, folder, out_dir, model_id) if folder else
               training.train_failure_model(spark, data_dir, out_dir, model_id))
    metrics.write.mode("overwrite").parquet(f"{out_dir}/training_metrics")
