import datetime as dt
import random

import pytest

from helpers import data_dir
from shiprisk.operators import alerts, dashboard


def test_limits_beyond_64_bits(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(300):
        past_n = draw.randint(1, 10**18)
        past_d = draw.randint(0, past_n)
        n = draw.randint(10, 10**17)
        # right at the limit, where doubles can't tell
        limit = n * past_d / past_n + 3 * (n * past_d / past_n * (1 - past_d / past_n)) ** 0.5
        rows.append((n, min(n, max(0, int(limit) + draw.randint(-2, 2))), past_n, past_d))
    table = spark.createDataFrame(rows, "n long, d long, pn long, pd long")
    found = table.select("*", alerts.beyond_limit("n", "d", "pn", "pd").alias("beyond")).collect()
    for n, d, N, D, beyond in found:
        assert beyond == (d * N > n * D and (d * N - n * D) ** 2 > 9 * n * D * (N - D))


def test_a_page_of_an_empty_selection(spark):
    shipments = spark.read.parquet(data_dir("sf0.001") + "/shipments.parquet")
    filters = spark.createDataFrame([(1, [], None, 0.5)], "filter_id long, carriers array<string>, origins array<string>, risk_threshold double")
    rows = dashboard.session_panels(dashboard.session_base(shipments, filters), filters).collect()
    assert sorted(r.panel for r in rows) == ["histogram"] * 50 + ["kpi"] * 4
    assert {r.x: r.value for r in rows if r.panel == "kpi"} == {
        "total_shipments": 0, "disruption_rate": None, "avg_risk_score": None, "high_risk_shipments": 0}
