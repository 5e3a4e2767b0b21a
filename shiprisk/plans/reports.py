"""Report jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import approx, profiles, reports
from shiprisk.sources import tables


def with_disrupted(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_disrupted(tables.shipments(spark, data_dir)).select(
        "shipment_id", "status", "ingested_at", "disrupted")


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_performance(tables.shipments(spark, data_dir))


def route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_risk(tables.shipments(spark, data_dir))


def daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_operations(tables.shipments(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_scorecard(tables.supplier_reports(spark, data_dir))


def carrier_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.carrier_monthly_performance(tables.shipments(spark, data_dir))


def weekday_disruption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekday_disruption_profile(tables.shipments(spark, data_dir))


def risk_bin_disruption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.risk_bin_disruption_rate(tables.shipments(spark, data_dir))


def supplier_disruption_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.supplier_disruption_exposure(tables.shipments(spark, data_dir),
                                                 tables.supplier_reports(spark, data_dir))


def duplicate_shipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_shipment_report(tables.shipments(spark, data_dir))


def approx_median_weight_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_weight_by_carrier(tables.shipments(spark, data_dir))


def approx_distinct_shipments_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_shipments_by_carrier(tables.shipments(spark, data_dir))


def approx_risk_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_risk_quantiles_by_route(tables.shipments(spark, data_dir))


def open_shipment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.open_shipment_aging(tables.shipments(spark, data_dir))


def route_transit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.route_transit_profile(tables.shipments(spark, data_dir))
