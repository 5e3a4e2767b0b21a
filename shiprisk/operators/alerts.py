"""Days on which a carrier or an origin had far more disruptions than its past suggests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.functions import disrupted_flag

#: Calendar days that a day is compared with.
PAST_DAYS = 30
#: Shipments that a day must have.
LEAST_SHIPMENTS = 10


@F.pandas_udf(T.BooleanType())
def beyond_limit(n: pd.Series, d: pd.Series, past_n: pd.Series, past_d: pd.Series) -> pd.Series:
    """Is ``d`` of ``n`` more than three standard deviations above the past rate?

    With N and D for the past counts, D/N expects n*D/N disruptions with variance
    n * D/N * (1 - D/N). Both sides are multiplied by N squared and compared as whole numbers,
    which have no greatest value in Python.
    """
    rows = zip(*(c.tolist() for c in (n, d, past_n, past_d)))
    return pd.Series([x * N > m * D and (x * N - m * D) ** 2 > 9 * m * D * (N - D) for m, x, N, D in rows], dtype=bool)


def disruption_alerts(shipments: DataFrame) -> DataFrame:
    """(dimension, value, day, shipments, disruptions, past_shipments, past_disruptions) of alarming days.

    The past are the 30 calendar days before; days without shipments add nothing. Shipments
    are counted per day first, so the windows run over a small table.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in ("carrier", "origin")]))
    daily = (shipments.where("ship_date IS NOT NULL")
             .select(F.to_date("ship_date").alias("day"), disrupted_flag().alias("d"), named.alias("of"))
             .where("of.value IS NOT NULL").groupBy("of.dimension", "of.value", "day")
             .agg(F.count(F.lit(1)).alias("shipments"), F.sum("d").alias("disruptions")))
    past = Window.partitionBy("dimension", "value").orderBy(F.unix_date("day")).rangeBetween(-PAST_DAYS, -1)
    counted = daily.select("*", F.sum("shipments").over(past).alias("past_shipments"),
                           F.sum("disruptions").over(past).alias("past_disruptions"))
    return counted.where((F.col("shipments") >= LEAST_SHIPMENTS) & (F.col("past_shipments") > 0)).where(
        beyond_limit("shipments", "disruptions", "past_shipments", "past_disruptions"))


DISRUPTION_ALERTS_SQL = """
WITH daily AS (
    SELECT dimension, value, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'DISRUPTED') AS d
    FROM (SELECT 'carrier' AS dimension, carrier AS value, CAST(ship_date AS DATE) AS day, status FROM shipments
          UNION ALL SELECT 'origin', origin, CAST(ship_date AS DATE), status FROM shipments)
    WHERE value IS NOT NULL AND day IS NOT NULL GROUP BY dimension, value, day
), counted AS (
    SELECT *, CAST(SUM(n) OVER w AS HUGEINT) AS pn, CAST(SUM(d) OVER w AS HUGEINT) AS pd FROM daily
    WINDOW w AS (PARTITION BY dimension, value ORDER BY day RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT dimension, value, day, n, d, pn, pd FROM counted
WHERE n >= 10 AND pn > 0 AND d * pn > n * pd AND (d * pn - n * pd) * (d * pn - n * pd) > 9 * n * pd * (pn - pd)
"""
