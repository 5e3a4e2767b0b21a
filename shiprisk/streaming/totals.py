"""Running totals over the shipments stream: per ship day, per carrier and
the headline figures.

The source is the raw shipments table read as a stream of files. Totals are
stateful streaming aggregations; every micro-batch writes the complete
current result as a new committed version of a result table, so a restart
after a stop resumes from the checkpoint without counting a row twice.
Distinct counts use ``size(collect_set(...))`` (a streaming aggregation cannot
count distinct values directly); the sets hold carriers or origins of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.functions import clean_double, disrupted_flag, rounded_ratio
from shiprisk.operators.dashboard import RISK_THRESHOLD
from shiprisk.sources.versioned import write_version


def shipment_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(schemas.SHIPMENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source_dir)


def daily_totals(stream: DataFrame) -> DataFrame:
    s = stream.where(F.col("ship_date").isNotNull())
    return s.groupBy(F.to_date("ship_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("shipments_today"),
        F.sum(disrupted_flag("status")).cast("long").alias("disruptions_today"),
        F.sum(clean_double("risk_score")).alias("__risk_sum"),
        F.count(clean_double("risk_score")).alias("__risk_n"),
        F.collect_set("carrier").alias("__carriers"),
        F.collect_set("origin").alias("__origins"),
        F.sum("weight_kg").alias("total_weight_kg"))


def finish_daily(totals: DataFrame) -> DataFrame:
    return totals.select(
        "report_date", "shipments_today", "disruptions_today",
        F.try_divide(F.col("__risk_sum"), F.col("__risk_n").cast("double")).alias("avg_risk_today"),
        F.size("__carriers").cast("long").alias("active_carriers"),
        F.size("__origins").cast("long").alias("active_origins"), "total_weight_kg")


def carrier_totals(stream: DataFrame) -> DataFrame:
    return stream.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum(disrupted_flag("status")).cast("long").alias("disrupted_count"),
        F.sum(clean_double("risk_score")).alias("__risk_sum"),
        F.count(clean_double("risk_score")).alias("__risk_n"),
        F.min("ship_date").alias("earliest_shipment"),
        F.max("ship_date").alias("latest_shipment"))


def finish_carrier(totals: DataFrame) -> DataFrame:
    return totals.select(
        "carrier", "total_shipments", "disrupted_count",
        rounded_ratio("disrupted_count", "total_shipments").alias("disruption_rate"),
        F.try_divide(F.col("__risk_sum"), F.col("__risk_n").cast("double")).alias("avg_risk_score"),
        "earliest_shipment", "latest_shipment")


def kpi_totals(stream: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    risk = clean_double("risk_score")
    return stream.groupBy().agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum(disrupted_flag("status")).cast("long").alias("__dis"),
        F.sum(risk).alias("__risk_sum"), F.count(risk).alias("__risk_n"),
        F.count_if(risk > F.lit(threshold)).alias("high_risk_shipments"))


def finish_kpi(totals: DataFrame) -> DataFrame:
    return totals.select(
        "total_shipments",
        F.try_divide(F.col("__dis").cast("double"), F.col("total_shipments").cast("double")).alias("disruption_rate"),
        F.try_divide(F.col("__risk_sum"), F.col("__risk_n").cast("double")).alias("avg_risk_score"),
        "high_risk_shipments")


def run_totals(aggregated: DataFrame, finish, result_root: str, checkpoint: str, available_now: bool = True):
    """Keep ``finish(aggregated)`` current as versions under ``result_root``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(finish(batch), result_root, batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (aggregated.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
