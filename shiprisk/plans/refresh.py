"""The whole refresh: ingest feeds, republish views, rebuild features,
retrain, save the model and score open shipments.

``run_refresh`` works on live raw tables in a data folder (``shipments.parquet``
and ``supplier_reports.parquet``). The job form first copies the given raw
tables into a new working folder, because the given folder is read-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.plans import ingest as ingest_jobs
from shiprisk.plans import model as model_jobs
from shiprisk.plans import views
from shiprisk.session import work_dir
from shiprisk.sources import tables


def run_refresh(spark: SparkSession, manifest: DataFrame, lines: DataFrame, live_dir: str) -> list[tuple[str, str, int]]:
    """Run every step against the raw tables in ``live_dir``; returns
    (step, detail, rows) records."""
    steps = []
    ship_path = tables.table_path(live_dir, "shipments")
    rep_path = tables.table_path(live_dir, "supplier_reports")
    audit_path = work_dir(spark, "feed_file_audit")
    totals = ingest_jobs.ingest_manifest(spark, manifest, lines, ship_path, rep_path, audit_path)
    for r in totals.groupBy("feed_type").agg(F.sum("rows_loaded").alias("rows")).collect():
        steps.append(("ingest", r.feed_type, int(r.rows)))
    names = views.register_report_views(spark, ship_path, rep_path)
    for r in views.view_row_counts(spark, names).collect():
        steps.append(("view", r.view_name, int(r.row_count)))
    result = model_jobs.train_model(spark, live_dir)
    steps.append(("model", result["model_path"], 0))
    steps.append(("model_roc_auc", f"{result['roc_auc']:.4f}" if result["roc_auc"] is not None else "", 0))
    scores = model_jobs.score_new_shipments(spark, live_dir)
    steps.append(("scores", "open shipments", scores.count()))
    return steps


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    live = work_dir(spark, "live")
    for name in ("shipments", "supplier_reports"):
        tables.read_table(spark, data_dir, name).write.parquet(tables.table_path(live, name))
    steps = run_refresh(spark, tables.feed_manifest(spark, data_dir), tables.feed_lines(spark, data_dir), live)
    return spark.createDataFrame(steps, "step string, detail string, rows bigint")
