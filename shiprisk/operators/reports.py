"""The four operational report views and the disruption flag.

Each function takes the raw table and returns the report as a lazy
DataFrame. Each ``*_SQL`` constant states the same report in plain SQL over
tables named ``shipments`` and ``supplier_reports``; the test suite runs it in
DuckDB and compares results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions import (
    calendar_day_diff,
    clean_double,
    disrupted_flag,
    ratio,
    round_half_up,
    rounded_ratio,
)
from shiprisk.operators.aggregates import null_safe_join, weighted_median

#: Default minimum shipments for a route to be reported.
MIN_ROUTE_VOLUME = 10
#: Rows in the trailing mean of daily disruptions (current row and 6 before).
DAILY_TRAILING_ROWS = 7
#: Reliability score weights: punctuality, defect-free share, speed; lead-time cap in days.
RELIABILITY_WEIGHTS = (0.5, 0.3, 0.2)
LEAD_TIME_CAP_DAYS = 30.0


WITH_DISRUPTED_SQL = """
SELECT shipment_id, status, ingested_at,
       CAST(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END AS INTEGER) AS disrupted
FROM shipments
"""


def with_disrupted(shipments: DataFrame) -> DataFrame:
    """Add the 0/1 ``disrupted`` flag derived from the status text."""
    return shipments.withColumn("disrupted", disrupted_flag("status").cast("int"))


CARRIER_PERFORMANCE_SQL = """
SELECT carrier,
       COUNT(*) AS total_shipments,
       CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disrupted_count,
       ((20000 * SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 10000.0
           AS disruption_rate,
       AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk_score,
       MEDIAN(weight_kg) AS median_weight_kg,
       AVG(date_diff('day', CAST(ship_date AS DATE), CAST(expected_delivery AS DATE))) AS avg_transit_days,
       MIN(ship_date) AS earliest_shipment,
       MAX(ship_date) AS latest_shipment
FROM shipments
GROUP BY carrier
"""


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier (as written, NULL its own group): volume, disruptions,
    rounded rate, mean risk, exact median weight, mean calendar transit days
    and the ship date range.

    Rows are first reduced to one partial row per (carrier, weight); the
    totals and the exact median are both finished from that table, so the
    shipments are read and shuffled once and a hot carrier costs one row per
    distinct weight.
    """
    s = shipments.select(
        "carrier", "weight_kg", "ship_date",
        disrupted_flag("status").alias("d"),
        clean_double("risk_score").alias("risk"),
        calendar_day_diff("ship_date", "expected_delivery").alias("transit"),
    )
    partial = s.groupBy("carrier", "weight_kg").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("d").alias("__d"),
        F.sum("risk").alias("__rs"), F.count("risk").alias("__rn"),
        F.sum("transit").alias("__ts"), F.count("transit").alias("__tn"),
        F.min("ship_date").alias("__first"), F.max("ship_date").alias("__last"),
    )
    totals = partial.groupBy("carrier").agg(
        F.sum("__n").cast("long").alias("total_shipments"),
        F.sum("__d").cast("long").alias("disrupted_count"),
        ratio(F.sum("__rs"), F.sum("__rn")).alias("avg_risk_score"),
        ratio(F.sum("__ts"), F.sum("__tn")).alias("avg_transit_days"),
        F.min("__first").alias("earliest_shipment"),
        F.max("__last").alias("latest_shipment"),
    )
    medians = weighted_median(partial, ["carrier"], "weight_kg", "__n", "median_weight_kg")
    return null_safe_join(totals, medians, ["carrier"]).select(
        "carrier", "total_shipments", "disrupted_count",
        rounded_ratio("disrupted_count", "total_shipments").alias("disruption_rate"),
        "avg_risk_score", "median_weight_kg", "avg_transit_days",
        "earliest_shipment", "latest_shipment",
    )


ROUTE_RISK_SQL = """
SELECT origin, destination, carrier,
       COUNT(*) AS volume,
       AVG(r) AS avg_risk,
       STDDEV_SAMP(r) AS risk_volatility,
       CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disruptions,
       ((20000 * SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) + COUNT(*)) // (2 * COUNT(*))) / 10000.0
           AS disruption_rate
FROM (SELECT *, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS r FROM shipments)
GROUP BY origin, destination, carrier
HAVING COUNT(*) >= 10
ORDER BY avg_risk DESC NULLS LAST, origin, destination, carrier
"""


def route_risk(shipments: DataFrame, min_volume: int = MIN_ROUTE_VOLUME) -> DataFrame:
    """Per (origin, destination, carrier) with at least ``min_volume`` rows:
    mean risk, its sample standard deviation and the rounded disruption rate,
    riskiest first."""
    keys = ["origin", "destination", "carrier"]
    s = shipments.select(*keys, disrupted_flag("status").alias("d"),
                         clean_double("risk_score").alias("risk"))
    g = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("volume"),
        F.avg("risk").alias("avg_risk"),
        F.stddev_samp("risk").alias("risk_volatility"),
        F.sum("d").cast("long").alias("disruptions"),
    ).where(F.col("volume") >= min_volume)
    return g.select(
        *keys, "volume", "avg_risk", "risk_volatility", "disruptions",
        rounded_ratio("disruptions", "volume").alias("disruption_rate"),
    ).orderBy(F.desc_nulls_last("avg_risk"), *[F.asc_nulls_last(k) for k in keys])


DAILY_OPERATIONS_SQL = """
WITH daily AS (
    SELECT CAST(ship_date AS DATE) AS report_date,
           COUNT(*) AS shipments_today,
           CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disruptions_today,
           AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk_today,
           COUNT(DISTINCT carrier) AS active_carriers,
           COUNT(DISTINCT origin) AS active_origins,
           SUM(weight_kg) AS total_weight_kg
    FROM shipments
    GROUP BY 1
)
SELECT *, AVG(disruptions_today) OVER (ORDER BY report_date ASC NULLS LAST
                                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_disruption_avg
FROM daily
ORDER BY report_date DESC NULLS LAST
"""


def daily_totals(shipments: DataFrame) -> DataFrame:
    """Per ship day (NULL ship dates form one NULL day): rows, disruptions,
    mean risk, distinct carriers and origins and total weight.

    Rows are first reduced to (day, carrier, origin) partial sums, so the two
    distinct counts run over a table bounded by days x carriers x origins
    instead of expanding every record.
    """
    s = shipments.select(
        F.to_date("ship_date").alias("report_date"), "carrier", "origin",
        disrupted_flag("status").alias("d"),
        clean_double("risk_score").alias("risk"), "weight_kg",
    )
    partial = s.groupBy("report_date", "carrier", "origin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("d").alias("dis"),
        F.sum("risk").alias("risk_sum"),
        F.count("risk").alias("risk_n"),
        F.sum("weight_kg").alias("weight_sum"),
    )
    return partial.groupBy("report_date").agg(
        F.sum("n").cast("long").alias("shipments_today"),
        F.sum("dis").cast("long").alias("disruptions_today"),
        ratio(F.sum("risk_sum"), F.sum("risk_n")).alias("avg_risk_today"),
        F.count_distinct("carrier").alias("active_carriers"),
        F.count_distinct("origin").alias("active_origins"),
        F.sum("weight_sum").alias("total_weight_kg"),
    )


def daily_operations(shipments: DataFrame, trailing_rows: int = DAILY_TRAILING_ROWS) -> DataFrame:
    """Daily totals plus the mean of daily disruptions over the current and
    ``trailing_rows - 1`` previous day rows (rows, not calendar days), newest
    first. The window runs over one row per day, so its single partition stays
    small however large the table grows."""
    trailing = (Window.orderBy(F.asc_nulls_last("report_date"))
                .rowsBetween(1 - trailing_rows, Window.currentRow))
    return (daily_totals(shipments)
            .withColumn("rolling_7d_disruption_avg", F.avg("disruptions_today").over(trailing))
            .orderBy(F.desc_nulls_last("report_date")))


SUPPLIER_SCORECARD_SQL = """
WITH g AS (
    SELECT supplier_id, supplier_name, region,
           AVG(CASE WHEN isnan(on_time_rate) THEN NULL ELSE on_time_rate END) AS avg_on_time_rate,
           AVG(CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END) AS avg_defect_rate,
           AVG(CASE WHEN isnan(avg_lead_time_days) THEN NULL ELSE avg_lead_time_days END) AS avg_lead_time,
           COUNT(DISTINCT report_date) AS reporting_periods
    FROM supplier_reports
    GROUP BY supplier_id, supplier_name, region
)
SELECT *, CASE WHEN avg_lead_time IS NOT NULL
                THEN ROUND(0.5 * avg_on_time_rate + 0.3 * (1 - avg_defect_rate)
                           + 0.2 * (1 - LEAST(avg_lead_time / 30.0, 1)), 4) END AS reliability_score
FROM g
ORDER BY reliability_score DESC NULLS LAST, supplier_id, supplier_name, region
"""


def reliability_score(on_time, defect, lead_time) -> F.Column:
    """0.5 t + 0.3 (1 - f) + 0.2 (1 - min(l / 30, 1)), half up to 4 places;
    NULL when any input is NULL (a supplier without lead time is not scored)."""
    w_on_time, w_quality, w_speed = RELIABILITY_WEIGHTS
    t, f, lt = F.col(on_time), F.col(defect), F.col(lead_time)
    capped = F.when(lt / LEAD_TIME_CAP_DAYS > 1, F.lit(1.0)).otherwise(lt / LEAD_TIME_CAP_DAYS)
    score = w_on_time * t + w_quality * (1 - f) + w_speed * (1 - capped)
    return F.when(t.isNull() | f.isNull() | lt.isNull(), F.lit(None).cast("double")) \
        .otherwise(round_half_up(score, 4))


def supplier_scorecard(reports: DataFrame) -> DataFrame:
    """Per (supplier_id, supplier_name, region): unweighted report means,
    distinct reporting periods and the reliability score, most reliable first."""
    keys = ["supplier_id", "supplier_name", "region"]
    g = reports.groupBy(*keys).agg(
        F.avg(clean_double("on_time_rate")).alias("avg_on_time_rate"),
        F.avg(clean_double("defect_rate")).alias("avg_defect_rate"),
        F.avg(clean_double("avg_lead_time_days")).alias("avg_lead_time"),
        F.count_distinct("report_date").alias("reporting_periods"),
    )
    return (g.withColumn("reliability_score",
                         reliability_score("avg_on_time_rate", "avg_defect_rate", "avg_lead_time"))
            .orderBy(F.desc_nulls_last("reliability_score"), *[F.asc_nulls_last(k) for k in keys]))
