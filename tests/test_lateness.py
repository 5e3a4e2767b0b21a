"""Daily totals with allowed lateness, over one load that comes in several files."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.sources.versioned import latest_path, read_latest
from shiprisk.streaming import lateness


def test_one_load_over_several_micro_batches_counts_every_row(spark, tmp_path):
    columns = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in schemas.TABLE_COLUMNS["shipments"])
    rows = (spark.range(300).select(
        F.lit("2025-03-01 10:00:00").cast("timestamp_ntz").alias("ship_date"),
        F.when(F.col("id") % 3 == 0, "DISRUPTED").otherwise("DELIVERED").alias("status"),
        F.when(F.col("id") < 290, "2025-03-02 06:00:00").otherwise("2025-03-20 06:00:00").cast("timestamp_ntz").alias("ingested_at")))
    rows.repartition(3).write.parquet(str(tmp_path / "in"))
    stream = (spark.readStream.schema(columns).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in")))
    for query in lateness.run_lateness(stream, str(tmp_path / "days"), str(tmp_path / "late"), str(tmp_path / "state")):
        query.awaitTermination()
    (day,) = read_latest(spark, str(tmp_path / "days")).collect()
    assert (day["shipments"], day["disruptions"], day["late_rows"], day["final"]) == (290, 97, 10, True)
    assert spark.read.parquet(str(tmp_path / "late")).count() == 10


def test_missing_log_means_no_version(spark, tmp_path):
    assert latest_path(spark, str(tmp_path / "none")) is None
