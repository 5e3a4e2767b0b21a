import datetime as dt
import random

import pytest

from helpers import assert_rows_equal
from shiprisk import schemas
from shiprisk.streaming import alerts
from shiprisk.streaming.totals import shipment_stream


def shipment(shipment_id, load, status, risk):
    row = dict.fromkeys(f.name for f in schemas.SHIPMENTS)
    return row | {"shipment_id": shipment_id, "ingested_at": dt.datetime(2026, 1, 1) + dt.timedelta(days=load),
                  "status": status, "risk_score": risk}


def expected_alerts(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        risk = r["risk_score"]
        if r["shipment_id"] is not None and r["status"] in (None, "IN_TRANSIT") and risk is not None and risk > 0.5:
            out.setdefault(r["shipment_id"], (r["shipment_id"], r["ingested_at"], risk))
    return list(out.values())


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 3, 4, 5]])
def test_one_alert_however_loads_are_cut(spark, tmp_path, cuts):
    r = random.Random(3)
    rows = [shipment(r.choice(["a", "A", "b ", "c", "d", "", None]), load,
                     r.choice(["IN_TRANSIT", None, "in_transit", "DISRUPTED"]), risk)
            for load in range(6) for risk in r.sample([0.1, 0.5, 0.51, 0.9, 1.7, -1.0, None, float("nan")], 6)]
    seen = set()  # one row for each shipment and load, so that the alert's risk is fixed
    rows = [x for x in rows if (k := (x["shipment_id"], x["ingested_at"])) not in seen and not seen.add(k)]
    rows += rows[:3]  # exact copies
    path = lambda name: str(tmp_path / name)
    (tmp_path / "source").mkdir()
    for low, high in zip([0, *cuts], [*cuts, 6]):
        part = [x for x in rows if low <= (x["ingested_at"] - dt.datetime(2026, 1, 1)).days < high]
        spark.createDataFrame(part, schemas.SHIPMENTS).write.mode("append").parquet(path("source"))
        for _ in range(2):  # a restart without new loads adds nothing
            alerts.run_alerts(shipment_stream(spark, path("source")), path("alerts"), path("state")).awaitTermination()
    found = spark.read.schema(alerts.ALERT_SCHEMA).parquet(path("alerts"))
    assert_rows_equal(found.collect(), expected_alerts(rows))
