"""Evaluation jobs for the upstream risk score as a disruption predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import metrics
from shiprisk.sources import tables


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.scored_rows(tables.shipments(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(_scored(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_scored(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_scored(spark, data_dir))
