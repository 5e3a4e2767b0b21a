"""Ingestion jobs: parse the feed files named by the manifest, append good
files to the raw tables and report what happened.

Raw tables are Parquet folders; appending adds files, so it creates a table
on first use and never rewrites or deduplicates earlier loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.operators import ingest
from shiprisk.session import work_dir
from shiprisk.sources import feeds, tables


def load_stamp() -> dt.datetime:
    """UTC load time, to the second, without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def append_rows(df: DataFrame, table_path: str) -> None:
    """Append ``df`` to the Parquet table at ``table_path`` (created if absent)."""
    df.write.mode("append").parquet(table_path)


def ingest_feed(spark: SparkSession, manifest: DataFrame, lines: DataFrame, feed_type: str,
                table_path: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Append every good file listed under ``feed_type`` to ``table_path``.

    Returns the rows appended per file (``path``, ``rows_appended``). Bad and
    missing files write nothing. The good rows are cached for the write and the
    count, then released.
    """
    stamp = stamp or load_stamp()
    rows = ingest.good_file_rows(manifest, lines, feed_type, stamp).persist()
    try:
        append_rows(rows.drop("path"), table_path)
        counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows_appended"))
        listed = feeds.listed_paths(manifest, feed_type)
        present = lines.select("path").distinct()
        result = (listed.join(present, "path", "left_semi").join(counts, "path", "left")
                  .select("path", F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended")))
        return _materialise(spark, result)
    finally:
        rows.unpersist()


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a small job result next to the checkpoint folder and read it back,
    so it no longer depends on cached or recomputed inputs."""
    path = work_dir(spark, "result")
    df.write.parquet(path)
    return spark.read.parquet(path)


def ingest_manifest(spark: SparkSession, manifest: DataFrame, lines: DataFrame, shipments_path: str,
                    suppliers_path: str, audit_path: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Run every batch of the manifest: append loaded entries to the two raw
    tables, write the per-entry audit, and return rows and files loaded per
    batch and type. Feed types are checked for the whole batch before any
    write."""
    stamp = stamp or load_stamp()
    audit = ingest.feed_file_audit(manifest, lines)
    audit.write.mode("errorifexists").parquet(audit_path)
    audit = spark.read.parquet(audit_path)
    targets = {"shipments": shipments_path, "suppliers": suppliers_path}
    for feed_type, path in targets.items():
        rows = ingest.manifest_load_rows(audit, manifest, lines, feed_type, stamp)
        append_rows(rows.drop("batch_id", "path"), path)
    return ingest.manifest_totals(audit)


# ----------------------------------------------------------------- jobs

def read_shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir), "shipments")


def read_supplier_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir), "suppliers")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.feed_file_audit(tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir))


def feed_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of bad feed rows and read it back."""
    path = work_dir(spark, "feed_quarantine")
    ingest.feed_row_validation(tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir)) \
        .write.parquet(path)
    return spark.read.parquet(path)


def _ingest_job(feed_type: str):
    table = schemas.FEED_TABLES[feed_type]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        path = work_dir(spark, table)
        ingest_feed(spark, tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir),
                    feed_type, path)
        return tables.conform(spark.read.parquet(path), schemas.TABLE_COLUMNS[table])
    job.__name__ = f"ingest_{table}_feed"
    return job


ingest_shipment_feed = _ingest_job("shipments")
ingest_supplier_feed = _ingest_job("suppliers")


def ingest_feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "manifest_run")
    totals = ingest_manifest(spark, tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir),
                             f"{base}/shipments", f"{base}/supplier_reports", f"{base}/feed_file_audit")
    return _materialise(spark, totals)
