"""Dashboard jobs over the raw shipments and the saved selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import dashboard
from shiprisk.session import work_dir
from shiprisk.sources import tables

#: Selection used by the selection job: two carriers from three origins.
SELECTION_CARRIERS = ["Northwind Freight", "Polar Parcel"]
SELECTION_ORIGINS = ["CN", "VN", "MX"]
#: Selection used by the trend job; narrow enough that some days are empty.
TREND_CARRIERS = ["Quillway Couriers"]
TREND_ORIGINS = ["BR"]


def filter_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_shipments(tables.shipments(spark, data_dir),
                                      SELECTION_CARRIERS, SELECTION_ORIGINS)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_summary(tables.shipments(spark, data_dir))


def carrier_disruption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.carrier_disruption_rate(tables.shipments(spark, data_dir))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.risk_histogram(tables.shipments(spark, data_dir))


def daily_disruption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_disruption_trend(tables.shipments(spark, data_dir),
                                            TREND_CARRIERS, TREND_ORIGINS)


def route_risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.route_risk_heatmap(tables.shipments(spark, data_dir))


def route_risk_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.route_risk_heatmap_wide(tables.shipments(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_options(tables.shipments(spark, data_dir))


def _batch(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.shipments(spark, data_dir), tables.dashboard_filters(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


dashboard_batch_kpis = _batch(dashboard.batch_kpis)
dashboard_batch_carrier_rates = _batch(dashboard.batch_carrier_rates)
dashboard_batch_histograms = _batch(dashboard.batch_histograms)
dashboard_batch_trends = _batch(dashboard.batch_trends)
dashboard_batch_heatmaps = _batch(dashboard.batch_heatmaps)


def dashboard_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel of the page for every saved selection, all from one stored base."""
    filters = tables.dashboard_filters(spark, data_dir)
    path = work_dir(spark, "dashboard_base")
    dashboard.session_base(tables.shipments(spark, data_dir), filters).write.parquet(path)
    return dashboard.session_panels(spark.read.parquet(path), filters)
