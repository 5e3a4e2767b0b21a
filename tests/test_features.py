import os
import re
import time

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_rows_equal, data_dir, duck
from shiprisk.operators import features as FT
from shiprisk.operators import sequence
from shiprisk.plans import features as jobs
from shiprisk.sources import tables

CASES = [
    (jobs.temporal_features, FT.TEMPORAL_FEATURES_SQL),
    (jobs.rolling_risk, FT.ROLLING_RISK_SQL),
    (jobs.day_window_rolling_risk, FT.DAY_WINDOW_ROLLING_RISK_SQL),
    (jobs.supplier_lags, FT.SUPPLIER_LAGS_SQL),
    (jobs.attach_supplier_reports, FT.ATTACH_SUPPLIER_REPORTS_SQL),
    (jobs.fill_missing, FT.FILL_MISSING_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, data_dir(sf)), sql, data_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rolling_risk_small_blocks_and_buckets(spark, sf):
    """Tiny blocks and one-minute buckets force many halos and offsets."""
    s = tables.shipments(spark, data_dir(sf))
    out = FT.rolling_risk(s, block_rows=37, bucket_micros=60_000_000).select(
        "shipment_id", "carrier", "ship_date", "ingested_at",
        "rolling_7d_risk_mean", "rolling_7d_risk_std", "rolling_30d_risk_mean", "rolling_30d_risk_std")
    assert_matches_sql(out, FT.ROLLING_RISK_SQL, data_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_day_window_small_units(spark, sf):
    s = tables.shipments(spark, data_dir(sf))
    out = FT.day_window_rolling_risk(s, unit_micros=600_000_000).select(
        "shipment_id", "carrier", "ship_date", "ingested_at",
        "risk_mean_7d", "risk_count_7d", "risk_mean_30d", "risk_count_30d")
    assert_matches_sql(out, FT.DAY_WINDOW_ROLLING_RISK_SQL, data_dir(sf))


def test_edge_rows(spark):
    import datetime as dt
    d = dt.datetime
    rows = [
        ("SH-1", "US", "UK", "A", d(2024, 1, 1, 23), d(2024, 1, 2, 1), 1.0, "DISRUPTED", 0.25),
        ("SH-2", "US", "UK", "A", d(2024, 1, 2, 8), d(2024, 1, 5, 8), 2.0, "DELIVERED", 0.5),
        ("SH-3", "CN", "UK", "A", d(2024, 1, 2, 8), d(2024, 1, 1, 9), 4.0, "disrupted", 0.75),
        ("SH-4", "CN", "DE", "A", d(2024, 1, 5, 0), None, 10.0, None, None),
        ("SH-5", "US", "DE", "B", d(2024, 1, 5, 12), d(2024, 1, 6, 12), None, "DISRUPTED", 1.0),
        ("SH-6", "US", "UK", None, d(2024, 1, 5, 13), d(2024, 1, 7, 13), 3.0, "DELIVERED", 0.125),
    ]
    cols = "shipment_id string, origin string, destination string, carrier string, ship_date timestamp_ntz, " \
           "expected_delivery timestamp_ntz, weight_kg double, status string, risk_score double"
    s = spark.createDataFrame(rows, cols).withColumn("ingested_at", F.lit(d(2024, 2, 1)).cast("timestamp_ntz")) \
        .withColumn("supplier_id", F.lit(None).cast("string"))
    t = FT.temporal_features(s).orderBy("shipment_id").select("ship_dayofweek", "transit_days").collect()
    assert [r[0] for r in t] == [0, 1, 1, 4, 4, 4]
    assert [r[1] for r in t] == [0, 3, -1, None, 1, 2]
    r = FT.fill_missing(FT.rolling_risk(s, block_rows=40, bucket_micros=60_000_000)).orderBy("shipment_id") \
        .select("rolling_7d_risk_mean", "rolling_7d_risk_std").collect()
    assert_rows_equal(r, [(0.25, 0.0), (0.375, 0.1767766953), (0.5, 0.25), (0.5, 0.25), (1.0, 0.0), (0.0, 0.0)],
                      tol=1e-9, ordered=True)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_build_features_rows_and_columns(spark, sf):
    folder = data_dir(sf)
    fb = jobs.build_features(spark, folder)
    assert fb.columns == FT.FEATURE_TABLE_COLUMNS
    assert fb.count() == duck("SELECT COUNT(*) FROM shipments", folder)[0][0]
    assert_matches_sql(fb, FT.BUILD_FEATURES_SQL, folder, tol=1e-9)


def test_feature_column_list(spark):
    got = [r.column_name for r in jobs.feature_column_list(spark, data_dir("sf0.001")).orderBy("position").collect()]
    assert got == ["origin", "destination", "carrier", "weight_kg", "risk_score", "supplier_id", "ship_dayofweek",
                   "ship_month", "transit_days", "rolling_7d_risk_mean", "rolling_7d_risk_std",
                   "rolling_30d_risk_mean", "rolling_30d_risk_std", "on_time_rate", "defect_rate",
                   "supplier_reliability_lag1", "supplier_defect_trend"]



def test_build_features_shuffles_whole_rows_twice(spark):
    """Once per supplier and once per carrier, also when no join side is small enough to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.build_features(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"\) Exchange\nInput [^\n]*weight_kg", plan)) == 2


def test_training_features_written_and_labelled(spark):
    folder = data_dir("sf0.01")
    df = jobs.build_training_features(spark, folder)
    assert df.columns == FT.FEATURE_TABLE_COLUMNS
    assert_matches_sql(df, FT.BUILD_TRAINING_FEATURES_SQL, folder, tol=1e-9)
    assert df.where("status = 'IN_TRANSIT'").count() == 0


def test_rolling_risk_blocks_smaller_than_frame(spark):
    """Blocks of 5 rows force halos that reach across several earlier blocks."""
    s = tables.shipments(spark, data_dir("sf0.001"))
    out = FT.rolling_risk(s, block_rows=5, bucket_micros=60_000_000).select(
        "shipment_id", "carrier", "ship_date", "ingested_at",
        "rolling_7d_risk_mean", "rolling_7d_risk_std", "rolling_30d_risk_mean", "rolling_30d_risk_std")
    assert_matches_sql(out, FT.ROLLING_RISK_SQL, data_dir("sf0.001"))


def test_features_of_large_tables_come_in_more_pieces(spark, monkeypatch):
    """The rows that a task sorts stay few however large the table is, and the features are the same."""
    s, r = tables.shipments(spark, data_dir("sf0.001")), tables.supplier_reports(spark, data_dir("sf0.001"))
    whole = FT.build_features(s, r).collect()
    monkeypatch.setattr(sequence, "TASK_ROWS", 50)
    small = FT.build_features(s, r, block_rows=40)
    assert small.rdd.getNumPartitions() >= s.count() / 50
    assert_rows_equal(small.collect(), whole)


def test_training_features_leave_no_rows_in_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        paths = [files.apply(i).getPath() for i in range(files.size())]
        return {p: os.path.getsize(p) for p in paths if os.path.basename(p).startswith("shuffle_") and os.path.exists(p)}

    before = shuffled()
    path = jobs.write_training_features(spark, data_dir("sf0.01"))
    written = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    for _ in range(20):  # files are removed in the background
        left = sum(size for p, size in shuffled().items() if p not in before)
        if left < written / 2:
            break
        time.sleep(0.5)
    assert left < written / 2


def test_features_built_in_parts_equal_those_built_at_once(spark):
    """Frames, lags and exact copies reach over the borders between parts; some rows lack a key or ship time."""
    import datetime as dt
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * n)
    rows = [(f"SH-{i * 37 % 101}", "US", "DE", "ABC"[i * i % 3] if i % 11 else None, day(i // 3) if i % 29 else None,
             day(i // 3 + 9), float(i % 7), "DISRUPTED" if i % 5 == 0 else "DELIVERED", i * 13 % 97 / 97 if i % 8 else None,
             day(i), f"S{i % 4}" if i % 13 else None) for i in range(240)]
    rows += rows[::6]
    schema = ("shipment_id string, origin string, destination string, carrier string, ship_date timestamp_ntz, "
              "expected_delivery timestamp_ntz, weight_kg double, status string, risk_score double, "
              "ingested_at timestamp_ntz, supplier_id string")
    shipments = spark.createDataFrame(rows, schema)
    reports = spark.createDataFrame(
        [(f"S{i % 3}", day(11 * i), i / 40, i / 90, 5.0, day(11 * i + 1)) for i in range(10)],
        "supplier_id string, report_date timestamp_ntz, on_time_rate double, defect_rate double, "
        "avg_lead_time_days double, ingested_at timestamp_ntz")
    parts = [p.collect() for p in FT.build_features_in_parts(shipments, reports, parts=3, part_rows=50)]
    assert len(parts) == 3 and max(map(len, parts)) < 140
    assert_rows_equal([r for p in parts for r in p], FT.build_features(shipments, reports).collect(), tol=0)
