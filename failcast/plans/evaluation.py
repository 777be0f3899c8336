"""Evaluation queries over the held-out scores of past models (``scored_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failcast.operators import evaluation as ev
from failcast.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_readings")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_counts(_scored(spark, data_dir))


def binary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: labelled rows, distinct classes, and whether it can be evaluated."""
    return ev.binary_check(_scored(spark, data_dir))


def class_scores(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Scores of the rows whose true class is ``k``."""
    return ev.class_scores(_scored(spark, data_dir), k)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model at the 0.5 decision threshold."""
    return ev.confusion_matrix(_counts(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision, recall and F1 per model at 0.5."""
    return ev.precision_recall_f1(_counts(spark, data_dir))


def decision_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates per model at 0.5."""
    return ev.decision_point(_counts(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """25-bin density histogram per model and true class over the class's own range."""
    return ev.score_histogram(_counts(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points per model, from the origin."""
    return ev.roc_curve(_counts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model."""
    return ev.roc_auc(_counts(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model from binned scores."""
    return ev.approx_roc_auc(_scored(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per model at every distinct score."""
    return ev.precision_recall_curve(_counts(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary models ranked by AUC, with their F1 at 0.5."""
    return ev.model_comparison(_counts(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and AUC per model rounded to two places, plus F1."""
    return ev.evaluation_report(_counts(spark, data_dir))
