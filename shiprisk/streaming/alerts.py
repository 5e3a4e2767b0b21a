"""One alert per shipment under way, as soon as a load shows it at high risk.

The stream keeps one flag for each shipment that has had its alert, so reloads, exact copies
and later scores raise none. Alerts go to a Parquet table through Spark's exactly-once file
sink; after a stop, the checkpoint resumes both the source and the flags. Flags are kept for
good: for very many shipments, set Spark's RocksDB state store, which keeps them on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiprisk.functions import clean_double
from shiprisk.operators.dashboard import RISK_THRESHOLD

ALERT_SCHEMA = "shipment_id string, alerted_at timestamp_ntz, risk_score double"


def alarming_rows(shipments: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Rows of shipments under way (or without a status) whose risk is above ``threshold``."""
    under_way = F.coalesce(F.col("status"), F.lit("IN_TRANSIT")) == "IN_TRANSIT"
    return shipments.where(F.col("shipment_id").isNotNull() & under_way & (clean_double("risk_score") > threshold)) \
        .select("shipment_id", F.col("ingested_at").alias("alerted_at"), "risk_score")


def _first_alert(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    first = None
    for rows in batches:
        rows = rows if first is None else pd.concat([first, rows])
        first = rows.sort_values(["alerted_at", "risk_score"], ascending=[True, False]).head(1)
    state.update((True,))
    yield first


def first_alerts(stream: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Each shipment's earliest alarming row, once. The stream must come in order of load time.

    Of rows with the same load time in one micro-batch, the one with the greatest risk counts.
    """
    return alarming_rows(stream, threshold).groupBy("shipment_id").applyInPandasWithState(
        _first_alert, ALERT_SCHEMA, "alerted boolean", "append", GroupStateTimeout.NoTimeout)


def run_alerts(stream: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True):
    """Start (or resume) writing alerts to the table at ``alerts_path``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (first_alerts(stream).writeStream.format("parquet").option("path", alerts_path)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger).start())


HIGH_RISK_ALERTS_SQL = """
WITH alarming AS (
    SELECT shipment_id, ingested_at, risk_score,
           row_number() OVER (PARTITION BY shipment_id ORDER BY ingested_at, risk_score DESC) AS n
    FROM shipments
    WHERE shipment_id IS NOT NULL AND (status IS NULL OR status = 'IN_TRANSIT')
      AND risk_score > 0.5 AND NOT isnan(risk_score)
)
SELECT shipment_id, ingested_at AS alerted_at, risk_score FROM alarming WHERE n = 1
"""
