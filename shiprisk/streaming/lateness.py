"""Daily totals with an allowed lateness, and a quarantine for late rows.

A row is on time when it has a ship date and was loaded at most
``ALLOWED_LATENESS_DAYS`` days after the end of its ship day; otherwise it is
late. Late rows go, unchanged, to a quarantine table through the exactly-once
Parquet file sink. A streaming aggregation counts on-time shipments and
disruptions and the late rows of each ship day; once a load comes after the
day's close, its totals are final. The state is one small record per ship day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions import disrupted_flag
from shiprisk.sources.versioned import write_version

ALLOWED_LATENESS_DAYS = 7


def classify(stream: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """Add ``report_date``, ``close_at`` (end of the ship day plus the
    allowance) and ``on_time``."""
    day = F.to_date("ship_date")
    close = F.date_add(day, 1 + lateness_days).cast("timestamp_ntz")
    return stream.withColumns({
        "report_date": day,
        "close_at": close,
        "on_time": F.coalesce(F.col("ship_date").isNotNull() & (F.col("ingested_at") <= close), F.lit(False)),
    })


def day_totals(classified: DataFrame) -> DataFrame:
    """Running counts per ship day, and the greatest load time seen for it.

    Whether a row is late depends on the row alone, so rows count in any order and
    however a load is spread over files and micro-batches.
    """
    return (classified.where(F.col("report_date").isNotNull()).groupBy("report_date")
            .agg(F.count_if("on_time").alias("shipments"),
                 F.count_if(F.col("on_time") & (disrupted_flag("status") == 1)).alias("disruptions"),
                 F.count_if(~F.col("on_time")).alias("late_rows"),
                 F.max("close_at").alias("close_at"), F.max("ingested_at").alias("loaded")))


def _publish_days(result_root: str):
    """Store all days as a new version; a day is final once any load came after its close."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("loaded").alias("newest"))  # one row
        days = batch.crossJoin(F.broadcast(newest)).select(
            "report_date", "shipments", "disruptions", "late_rows", (F.col("newest") > F.col("close_at")).alias("final"))
        write_version(days, result_root, batch_id)
    return publish


def run_lateness(stream: DataFrame, result_root: str, quarantine_path: str, checkpoint_root: str,
                 available_now: bool = True):
    """Start (or resume) the daily totals and the late-row quarantine."""
    classified = classify(stream)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    late = (classified.where(~F.col("on_time")).drop("report_date", "close_at", "on_time")
            .writeStream.format("parquet").option("path", quarantine_path)
            .option("checkpointLocation", f"{checkpoint_root}/late").outputMode("append")
            .trigger(**trigger).start())
    days = (day_totals(classified).writeStream.outputMode("complete").foreachBatch(_publish_days(result_root))
            .option("checkpointLocation", f"{checkpoint_root}/days").trigger(**trigger).start())
    return late, days
