"""Trend and profile reports that extend the four report views: carrier
months, weekdays, supplier exposure, risk calibration and reload duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions import clean_double, disrupted_flag, ratio, rounded_ratio, weekday_monday0
from shiprisk.operators.dashboard import HISTOGRAM_BINS, bin_spine, in_unit_range, risk_bin


def carrier_monthly_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier (NULL a group) and ship month: volume, disruptions, rounded
    rate and mean risk; rows without ship date are left out."""
    s = shipments.where(F.col("ship_date").isNotNull()).select(
        "carrier", F.trunc(F.to_date("ship_date"), "month").alias("month"),
        disrupted_flag("status").alias("d"), clean_double("risk_score").alias("risk"))
    g = s.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("d").cast("long").alias("disrupted_count"),
        F.avg("risk").alias("avg_risk_score"))
    return g.select("carrier", "month", "total_shipments", "disrupted_count",
                    rounded_ratio("disrupted_count", "total_shipments").alias("disruption_rate"),
                    "avg_risk_score")


CARRIER_MONTHLY_PERFORMANCE_SQL = """
SELECT carrier, CAST(date_trunc('month', ship_date) AS DATE) AS month,
       COUNT(*) AS total_shipments,
       CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disrupted_count,
       ((20000 * SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 10000.0
           AS disruption_rate,
       AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk_score
FROM shipments WHERE ship_date IS NOT NULL
GROUP BY 1, 2
"""


def weekday_disruption_profile(shipments: DataFrame) -> DataFrame:
    """Per carrier (NULL a group) and weekday of shipping (Monday 0)."""
    s = shipments.where(F.col("ship_date").isNotNull()).select(
        "carrier", weekday_monday0("ship_date").alias("weekday"), disrupted_flag("status").alias("d"))
    g = s.groupBy("carrier", "weekday").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("d").cast("long").alias("disruptions"))
    return g.withColumn("disruption_rate", ratio("disruptions", "shipments"))


WEEKDAY_DISRUPTION_PROFILE_SQL = """
SELECT carrier, CAST(isodow(ship_date) - 1 AS INTEGER) AS weekday, COUNT(*) AS shipments,
       CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disruptions,
       AVG(CASE WHEN status = 'DISRUPTED' THEN 1.0 ELSE 0.0 END) AS disruption_rate
FROM shipments WHERE ship_date IS NOT NULL
GROUP BY 1, 2
"""


def risk_bin_disruption_rate(shipments: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Observed disruption rate in each equal risk bin on [0, 1]; all bins
    present, rate NULL for an empty bin."""
    s = shipments.select(clean_double("risk_score").alias("risk"), disrupted_flag("status").alias("d")) \
        .where(in_unit_range(F.col("risk")))
    counts = s.groupBy(risk_bin(F.col("risk"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("d").alias("dis"))
    return (bin_spine(shipments.sparkSession, bins).join(counts, "bin", "left")
            .select("bin", (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("shipments"),
                    F.coalesce("dis", F.lit(0)).cast("long").alias("disruptions"),
                    ratio("dis", "n").alias("disruption_rate")))


RISK_BIN_DISRUPTION_RATE_SQL = """
WITH c AS (
    SELECT CAST(LEAST(FLOOR(risk_score * 50.0), 49) AS INTEGER) AS bin, COUNT(*) AS n,
           SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS dis
    FROM shipments
    WHERE risk_score IS NOT NULL AND NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 1
    GROUP BY 1
)
SELECT CAST(b.range AS INTEGER) AS bin, b.range / 50.0 AS bin_start, (b.range + 1) / 50.0 AS bin_end,
       COALESCE(c.n, 0) AS shipments, CAST(COALESCE(c.dis, 0) AS BIGINT) AS disruptions,
       CAST(c.dis AS DOUBLE) / NULLIF(c.n, 0) AS disruption_rate
FROM range(50) b LEFT JOIN c ON c.bin = b.range
"""


def supplier_disruption_exposure(shipments: DataFrame, reports: DataFrame) -> DataFrame:
    """Per supplier that ships: shipments, disruptions, rate and mean risk next
    to its report count and mean reported on-time rate.

    Both sides are aggregated per supplier before they meet, so the hot
    supplier is reduced map-side and the join is between two small tables.
    """
    ship = (shipments.where(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum(disrupted_flag("status")).cast("long").alias("disruptions"),
                 F.avg(clean_double("risk_score")).alias("avg_risk_score")))
    rep = (reports.where(F.col("supplier_id").isNotNull())
           .groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("reports"),
                F.avg(clean_double("on_time_rate")).alias("avg_on_time_rate")))
    return (ship.join(rep, "supplier_id", "left")
            .select("supplier_id", "shipments", "disruptions",
                    ratio("disruptions", "shipments").alias("disruption_rate"), "avg_risk_score",
                    F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), "avg_on_time_rate"))


SUPPLIER_DISRUPTION_EXPOSURE_SQL = """
WITH s AS (
    SELECT supplier_id, COUNT(*) AS shipments,
           CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disruptions,
           AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk_score
    FROM shipments WHERE supplier_id IS NOT NULL GROUP BY 1
), r AS (
    SELECT supplier_id, COUNT(*) AS reports,
           AVG(CASE WHEN isnan(on_time_rate) THEN NULL ELSE on_time_rate END) AS avg_on_time_rate
    FROM supplier_reports WHERE supplier_id IS NOT NULL GROUP BY 1
)
SELECT s.supplier_id, s.shipments, s.disruptions, CAST(s.disruptions AS DOUBLE) / s.shipments AS disruption_rate,
       s.avg_risk_score, COALESCE(r.reports, 0) AS reports, r.avg_on_time_rate
FROM s LEFT JOIN r USING (supplier_id)
"""


def duplicate_shipment_report(shipments: DataFrame) -> DataFrame:
    """Shipment ids loaded more than once: row count, exact copies, distinct
    statuses and first and last load time.

    Rows are hash-partitioned by shipment id once; both the exact-copy count
    and the per-id totals then aggregate inside those partitions.
    """
    cols = shipments.columns
    by_id = shipments.where(F.col("shipment_id").isNotNull()).repartition("shipment_id")
    distinct_rows = by_id.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    g = distinct_rows.groupBy("shipment_id").agg(
        F.sum("__n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("__distinct"),
        F.count_distinct("status").alias("statuses"),
        F.min("ingested_at").alias("first_loaded"),
        F.max("ingested_at").alias("last_loaded"))
    return g.where(F.col("copies") > 1).select(
        "shipment_id", "copies", (F.col("copies") - F.col("__distinct")).alias("exact_copies"),
        "statuses", "first_loaded", "last_loaded")


DUPLICATE_SHIPMENT_REPORT_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY ALL)
SELECT shipment_id, CAST(SUM(n) AS BIGINT) AS copies, CAST(SUM(n) - COUNT(*) AS BIGINT) AS exact_copies,
       COUNT(DISTINCT status) AS statuses, MIN(ingested_at) AS first_loaded, MAX(ingested_at) AS last_loaded
FROM d GROUP BY shipment_id HAVING SUM(n) > 1
"""


#: Age buckets, in whole days since shipping, for shipments still in transit.
AGE_BUCKETS = ((0, 2, "0-2 days"), (3, 7, "3-7 days"), (8, 14, "8-14 days"), (15, None, "15+ days"))


def open_shipment_aging(shipments: DataFrame) -> DataFrame:
    """Per carrier and age bucket: shipments whose latest record has no
    outcome yet (status NULL or ``IN_TRANSIT``), aged in whole 24-hour days
    from ship time to the table's latest load time. Open shipments without a
    ship time are counted in an ``unknown`` bucket.

    The latest record per shipment is the state-table rule (greatest load
    time, then greatest values); the as-of time is one scalar aggregate.
    """
    from shiprisk.functions import elapsed_days
    from shiprisk.operators.features import has_outcome
    from shiprisk.operators.state import shipment_state

    latest = shipment_state(shipments).where(~has_outcome())
    as_of = shipments.agg(F.max("ingested_at").alias("__as_of"))
    aged = latest.crossJoin(F.broadcast(as_of)).withColumn("__age", elapsed_days("ship_date", "__as_of"))
    bucket = F.lit("unknown")
    for lo, hi, label in reversed(AGE_BUCKETS):
        cond = F.col("__age") >= lo if hi is None else F.col("__age").between(lo, hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    bucket = F.when(F.col("__age") < 0, F.lit("shipped after last load")).otherwise(bucket)
    return aged.groupBy("carrier", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_shipments"),
        F.avg(clean_double("risk_score")).alias("avg_risk_score"))


OPEN_SHIPMENT_AGING_SQL = """
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY ingested_at DESC NULLS LAST,
            origin DESC NULLS LAST, destination DESC NULLS LAST, carrier DESC NULLS LAST, ship_date DESC NULLS LAST,
            expected_delivery DESC NULLS LAST, weight_kg DESC NULLS LAST, status DESC NULLS LAST,
            risk_score DESC NULLS LAST, supplier_id DESC NULLS LAST) AS rn
        FROM shipments WHERE shipment_id IS NOT NULL)
    WHERE rn = 1 AND (status IS NULL OR status = 'IN_TRANSIT')
), aged AS (
    SELECT *, CAST(floor(date_diff('microsecond', ship_date, (SELECT MAX(ingested_at) FROM shipments))
                         / 86400000000.0) AS BIGINT) AS age
    FROM latest
)
SELECT carrier,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'shipped after last load'
            WHEN age <= 2 THEN '0-2 days' WHEN age <= 7 THEN '3-7 days' WHEN age <= 14 THEN '8-14 days'
            ELSE '15+ days' END AS age_bucket,
       COUNT(*) AS open_shipments,
       AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk_score
FROM aged GROUP BY 1, 2
"""


def route_transit_profile(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per carrier and (origin, destination): shipments with both times, mean
    planned transit in calendar days and approximate median and 90th
    percentile of planned transit, to spot routes whose plans drift. Uses a
    mergeable quantile sketch, so hot carriers are reduced map-side."""
    from shiprisk.functions import calendar_day_diff

    s = (shipments.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
         .select("carrier", "origin", "destination",
                 calendar_day_diff("ship_date", "expected_delivery").alias("transit"))
         .where(F.col("transit").isNotNull()))
    g = s.groupBy("carrier", "origin", "destination").agg(
        F.count(F.lit(1)).alias("planned"),
        F.avg("transit").alias("avg_planned_days"),
        F.percentile_approx("transit", [0.5, 0.9], accuracy).alias("__q"))
    return g.select("carrier", "origin", "destination", "planned", "avg_planned_days",
                    F.col("__q")[0].alias("p50_planned_days"), F.col("__q")[1].alias("p90_planned_days"))
