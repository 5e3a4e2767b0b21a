"""Approximate aggregates for tables where exact ones are too costly.

All use Spark's mergeable sketches (quantile summaries, HyperLogLog++), so
partial results combine map-side and a hot group never gathers its raw values
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.functions import clean_double
from shiprisk.operators.dashboard import in_unit_range

#: Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_median_weight_by_carrier(shipments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    w = clean_double("weight_kg")
    return shipments.groupBy("carrier").agg(
        F.count(w).alias("weights"),
        F.percentile_approx(w, 0.5, accuracy).alias("approx_median_weight_kg"))


def approx_distinct_shipments_by_carrier(shipments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return shipments.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("shipment_id", rsd).alias("approx_distinct_ids"))


def approx_risk_quantiles_by_route(shipments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    s = (shipments.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
         .select("origin", "destination", clean_double("risk_score").alias("risk"))
         .where(in_unit_range(F.col("risk"))))
    q = s.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("scores"),
        F.percentile_approx("risk", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("origin", "destination", "scores",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
