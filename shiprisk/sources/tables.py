"""Raw table access.

Tables live as Parquet under a data folder, one ``<name>.parquet`` per table.
Readers project to the canonical schema so downstream plans see fixed types;
Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    columns = schemas.TABLE_COLUMNS.get(name)
    if columns is None:
        return df
    return conform(df, columns)


def conform(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` in order, cast to their types; absent ones become NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in columns
    ])


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def supplier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supplier_reports")


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_manifest")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def dashboard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_filters")
