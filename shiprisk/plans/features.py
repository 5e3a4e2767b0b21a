"""Feature jobs: calendar, rolling risk, supplier lags, as-of supplier join,
zero-fill and the model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.operators import features
from shiprisk.session import store, work_dir
from shiprisk.sources import tables


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.temporal_features(tables.shipments(spark, data_dir)).select(
        "shipment_id", "ingested_at", "ship_date", "ship_dayofweek", "ship_month", "transit_days")


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_risk(tables.shipments(spark, data_dir)).select(
        "shipment_id", "carrier", "ship_date", "ingested_at",
        "rolling_7d_risk_mean", "rolling_7d_risk_std", "rolling_30d_risk_mean", "rolling_30d_risk_std")


def day_window_rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.day_window_rolling_risk(tables.shipments(spark, data_dir)).select(
        "shipment_id", "carrier", "ship_date", "ingested_at",
        "risk_mean_7d", "risk_count_7d", "risk_mean_30d", "risk_count_30d")


def supplier_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.supplier_lags(tables.supplier_reports(spark, data_dir)).select(
        "supplier_id", "report_date", "ingested_at", "on_time_rate", "defect_rate",
        "supplier_reliability_lag1", "supplier_defect_trend")


def attach_supplier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.attach_supplier_reports(
        tables.shipments(spark, data_dir), tables.supplier_reports(spark, data_dir)).select(
        "shipment_id", "ingested_at", "supplier_id", "ship_date",
        "report_date", "on_time_rate", "defect_rate", "avg_lead_time_days")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fill_missing(tables.shipments(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(tables.shipments(spark, data_dir), tables.supplier_reports(spark, data_dir))


def feature_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input columns, in order, of the feature table built from the tables."""
    names = features.feature_columns(build_features(spark, data_dir))
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField("column_name", T.StringType(), False)])
    return spark.createDataFrame(list(enumerate(names)), schema)


def write_training_features(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the feature rows with a known outcome as Parquet and return their path.

    Windows and lags still see every row."""
    path = path or work_dir(spark, "training_features")
    parts = features.build_features_in_parts(tables.shipments(spark, data_dir), tables.supplier_reports(spark, data_dir),
                                             outcome_flag=True)
    for i, part in enumerate(parts):
        store(part.where(F.col("has_outcome")).drop("has_outcome"), path, "append" if i else "errorifexists")
    return path


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training feature table and read it back."""
    return spark.read.parquet(write_training_features(spark, data_dir))
