"""One clean row per shipment, with uniform spelling and its supplier's details."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.operators.state import (UPSERT_SHIPMENT_STATE_SQL, UPSERT_SUPPLIER_LATEST_SQL, shipment_state,
                                      supplier_latest)

#: Columns whose spelling is made uniform, each by itself.
SPELT = ("origin", "destination", "carrier", "status")


def _trimmed(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def common_spellings(rows: DataFrame, columns=SPELT) -> DataFrame:
    """(name, key, spelling): the commonest of all spellings in a column that differ in case and outer spaces only.

    Spellings are counted first, so that a frequent one is a single row. Of equally common
    ones the first in code-point order wins.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), _trimmed(c).alias("spelling")) for c in columns]))
    counts = rows.select(named.alias("v")).where("v.spelling IS NOT NULL").groupBy("v.name", "v.spelling").count()
    best = F.min(F.struct((-F.col("count")).alias("less"), "spelling"))
    return counts.groupBy("name", F.lower("spelling").alias("key")).agg(best.alias("best")).select("name", "key", "best.spelling")


def impossible_risk() -> Column:
    """True where a risk score is given but is no number from 0 to 1."""
    return F.col("risk_score").isNotNull() & ~F.col("risk_score").between(0, 1)


def unified_shipments(shipments: DataFrame, reports: DataFrame) -> DataFrame:
    """The latest record of each shipment, uniformly spelt, impossible risk scores set to NULL,
    with ``supplier_name`` and ``region`` of the supplier's latest report."""
    spellings = common_spellings(shipments)

    def respelt(rows: DataFrame, name: str) -> DataFrame:
        of = spellings.where(F.col("name") == name).select(F.col("key").alias("__key"), F.col("spelling").alias("__spelling"))
        return rows.join(of, F.lower(_trimmed(name)) == F.col("__key"), "left").withColumn(
            name, F.col("__spelling")).drop("__key", "__spelling")

    rows = reduce(respelt, SPELT, shipment_state(shipments))
    suppliers = supplier_latest(reports).select("supplier_id", "supplier_name", "region")
    rows = rows.withColumn("risk_score", F.when(~impossible_risk(), F.col("risk_score"))).join(suppliers, "supplier_id", "left")
    return rows.select(*shipments.columns, "supplier_name", "region")


UNIFIED_SHIPMENTS_SQL = "WITH s AS (" + UPSERT_SHIPMENT_STATE_SQL + "), u AS (" + UPSERT_SUPPLIER_LATEST_SQL + """), c AS (
    SELECT name, lower(spelling) AS key, FIRST(spelling ORDER BY n DESC, spelling) AS spelling
    FROM (SELECT name, trim(spelling, ' ') AS spelling, COUNT(*) AS n
          FROM (UNPIVOT (SELECT origin, destination, carrier, status FROM shipments) ON COLUMNS(*) INTO NAME name VALUE spelling)
          GROUP BY 1, 2) GROUP BY 1, 2
)
SELECT s.shipment_id, o.spelling AS origin, d.spelling AS destination, a.spelling AS carrier, s.ship_date, s.expected_delivery,
       s.weight_kg, t.spelling AS status, CASE WHEN s.risk_score BETWEEN 0 AND 1 AND NOT isnan(s.risk_score) THEN s.risk_score END
           AS risk_score,
       s.ingested_at, s.supplier_id, u.supplier_name, u.region
FROM s LEFT JOIN c o ON o.name = 'origin' AND o.key = lower(trim(s.origin, ' '))
LEFT JOIN c d ON d.name = 'destination' AND d.key = lower(trim(s.destination, ' '))
LEFT JOIN c a ON a.name = 'carrier' AND a.key = lower(trim(s.carrier, ' '))
LEFT JOIN c t ON t.name = 'status' AND t.key = lower(trim(s.status, ' ')) LEFT JOIN u ON u.supplier_id = s.supplier_id
"""
