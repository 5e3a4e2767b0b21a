"""State-table jobs: merge loads into keyed current-state tables.

State tables are Parquet folders written as numbered versions; each merge
reads the latest version, writes the next one and never rewrites a version
that is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import state
from shiprisk.session import work_dir
from shiprisk.sources import tables


def merge_loads(spark: SparkSession, loads: list[DataFrame], state_root: str, key: str,
                order: list[str]) -> DataFrame:
    """Merge each load in turn into the state table under ``state_root``."""
    current = None
    for version, load in enumerate(loads):
        merged = state.merge_state(current, load, key, order)
        path = f"{state_root}/v{version:06d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    return current


def upsert_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole shipments table into a new state table in one load."""
    return merge_loads(spark, [tables.shipments(spark, data_dir)], work_dir(spark, "shipment_state"),
                       "shipment_id", state.SHIPMENT_STATE_ORDER)


def upsert_supplier_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the supplier reports into a new state table in one load."""
    return merge_loads(spark, [tables.supplier_reports(spark, data_dir)], work_dir(spark, "supplier_latest"),
                       "supplier_id", state.SUPPLIER_STATE_ORDER)
