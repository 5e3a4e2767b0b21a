"""Named report views over the raw tables.

Each view is stored as SQL text that names the raw table by path, so Spark
resolves the table (and lists its files) again on every query: rows
appended after registration show up without registering again. Registering
replaces any earlier definition. The SQL states the same reports as
``shiprisk.operators.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.sources import tables

_RATE = "CAST(((20000 * {k} + {n}) - pmod(20000 * {k} + {n}, 2 * {n})) div (2 * {n}) AS DOUBLE) / 10000.0"
_D = "CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END"
_RISK = "nanvl(risk_score, CAST(NULL AS DOUBLE))"

VIEW_SQL = {
    "carrier_performance": f"""
SELECT carrier,
       COUNT(1) AS total_shipments,
       CAST(SUM({_D}) AS BIGINT) AS disrupted_count,
       {_RATE.format(k=f"SUM({_D})", n="COUNT(1)")} AS disruption_rate,
       AVG({_RISK}) AS avg_risk_score,
       median(weight_kg) AS median_weight_kg,
       AVG(datediff(to_date(expected_delivery), to_date(ship_date))) AS avg_transit_days,
       MIN(ship_date) AS earliest_shipment,
       MAX(ship_date) AS latest_shipment
FROM {{shipments}}
GROUP BY carrier""",
    "route_risk": f"""
SELECT origin, destination, carrier,
       COUNT(1) AS volume,
       AVG({_RISK}) AS avg_risk,
       stddev_samp({_RISK}) AS risk_volatility,
       CAST(SUM({_D}) AS BIGINT) AS disruptions,
       {_RATE.format(k=f"SUM({_D})", n="COUNT(1)")} AS disruption_rate
FROM {{shipments}}
GROUP BY origin, destination, carrier
HAVING COUNT(1) >= 10
ORDER BY avg_risk DESC NULLS LAST, origin ASC NULLS LAST, destination ASC NULLS LAST, carrier ASC NULLS LAST""",
    "daily_operations": f"""
SELECT report_date, shipments_today, disruptions_today, avg_risk_today, active_carriers, active_origins,
       total_weight_kg,
       AVG(disruptions_today) OVER (ORDER BY report_date ASC NULLS LAST
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_disruption_avg
FROM (
    SELECT to_date(ship_date) AS report_date,
           COUNT(1) AS shipments_today,
           CAST(SUM({_D}) AS BIGINT) AS disruptions_today,
           AVG({_RISK}) AS avg_risk_today,
           COUNT(DISTINCT carrier) AS active_carriers,
           COUNT(DISTINCT origin) AS active_origins,
           SUM(weight_kg) AS total_weight_kg
    FROM {{shipments}}
    GROUP BY to_date(ship_date))
ORDER BY report_date DESC NULLS LAST""",
    "supplier_scorecard": """
SELECT *,
       CASE WHEN avg_on_time_rate IS NULL OR avg_defect_rate IS NULL OR avg_lead_time IS NULL THEN NULL
            ELSE round(0.5 * avg_on_time_rate + 0.3 * (1 - avg_defect_rate)
                       + 0.2 * (1 - CASE WHEN avg_lead_time / 30.0 > 1 THEN 1.0 ELSE avg_lead_time / 30.0 END), 4)
       END AS reliability_score
FROM (
    SELECT supplier_id, supplier_name, region,
           AVG(nanvl(on_time_rate, CAST(NULL AS DOUBLE))) AS avg_on_time_rate,
           AVG(nanvl(defect_rate, CAST(NULL AS DOUBLE))) AS avg_defect_rate,
           AVG(nanvl(avg_lead_time_days, CAST(NULL AS DOUBLE))) AS avg_lead_time,
           COUNT(DISTINCT report_date) AS reporting_periods
    FROM {reports}
    GROUP BY supplier_id, supplier_name, region)
ORDER BY reliability_score DESC NULLS LAST, supplier_id ASC NULLS LAST, supplier_name ASC NULLS LAST,
         region ASC NULLS LAST""",
}


def _path_ref(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def register_report_views(spark: SparkSession, shipments_path: str, reports_path: str) -> list[str]:
    """Register (or replace) the four report views over the raw tables at the
    given paths and return their names."""
    refs = {"shipments": _path_ref(shipments_path), "reports": _path_ref(reports_path)}
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql.format(**refs)}")
    return list(VIEW_SQL)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    counts = [(n, spark.table(n).count()) for n in names]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def refresh_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    names = register_report_views(spark, tables.table_path(data_dir, "shipments"),
                                  tables.table_path(data_dir, "supplier_reports"))
    return view_row_counts(spark, names)
