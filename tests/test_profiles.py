import math

import pytest

from helpers import assert_matches_sql, data_dir, duck
from shiprisk.operators import profiles as P
from shiprisk.plans import reports as jobs

CASES = [
    (jobs.carrier_monthly_performance, P.CARRIER_MONTHLY_PERFORMANCE_SQL),
    (jobs.weekday_disruption_profile, P.WEEKDAY_DISRUPTION_PROFILE_SQL),
    (jobs.risk_bin_disruption_rate, P.RISK_BIN_DISRUPTION_RATE_SQL),
    (jobs.supplier_disruption_exposure, P.SUPPLIER_DISRUPTION_EXPOSURE_SQL),
    (jobs.duplicate_shipment_report, P.DUPLICATE_SHIPMENT_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, data_dir(sf)), sql, data_dir(sf))


def _rank_ok(value, values, q):
    """value is one of values and its rank range touches q*n within max(1, 0.01 n)."""
    values = sorted(values)
    n = len(values)
    lo = values.index(value) + 1
    hi = n - values[::-1].index(value)
    slack = max(1.0, 0.01 * n)
    return value in values and lo - slack <= q * n <= hi + slack


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_median_weight(spark, sf):
    folder = data_dir(sf)
    rows = jobs.approx_median_weight_by_carrier(spark, folder).collect()
    raw = duck("SELECT carrier, weight_kg FROM shipments WHERE weight_kg IS NOT NULL", folder)
    groups = {}
    for c, w in raw:
        groups.setdefault(c, []).append(w)
    assert len(rows) == len({r[0] for r in duck("SELECT DISTINCT carrier FROM shipments", folder)})
    for r in rows:
        vals = groups.get(r.carrier, [])
        assert r.weights == len(vals)
        if vals:
            assert _rank_ok(r.approx_median_weight_kg, vals, 0.5)
        else:
            assert r.approx_median_weight_kg is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_ids(spark, sf):
    folder = data_dir(sf)
    exact = dict(((c, (n, d)) for c, n, d in duck(
        "SELECT carrier, COUNT(*), COUNT(DISTINCT shipment_id) FROM shipments GROUP BY 1", folder)))
    rows = jobs.approx_distinct_shipments_by_carrier(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, d = exact[r.carrier]
        assert r.rows == n
        assert abs(r.approx_distinct_ids - d) <= 0.05 * d


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_route_quantiles(spark, sf):
    folder = data_dir(sf)
    raw = duck("""SELECT origin, destination, risk_score FROM shipments
                  WHERE origin IS NOT NULL AND destination IS NOT NULL AND risk_score IS NOT NULL
                    AND NOT isnan(risk_score) AND risk_score BETWEEN 0 AND 1""", folder)
    groups = {}
    for o, d, r in raw:
        groups.setdefault((o, d), []).append(r)
    rows = jobs.approx_risk_quantiles_by_route(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.origin, r.destination)]
        assert r.scores == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert not math.isnan(v) and _rank_ok(v, vals, q)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_open_shipment_aging_matches_sql(spark, sf):
    assert_matches_sql(jobs.open_shipment_aging(spark, data_dir(sf)), P.OPEN_SHIPMENT_AGING_SQL, data_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_route_transit_profile(spark, sf):
    folder = data_dir(sf)
    raw = duck("""SELECT carrier, origin, destination,
                         date_diff('day', CAST(ship_date AS DATE), CAST(expected_delivery AS DATE)) AS t
                  FROM shipments WHERE origin IS NOT NULL AND destination IS NOT NULL
                    AND ship_date IS NOT NULL AND expected_delivery IS NOT NULL""", folder)
    groups = {}
    for c, o, d, t in raw:
        groups.setdefault((c, o, d), []).append(t)
    rows = jobs.route_transit_profile(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.carrier, r.origin, r.destination)]
        assert r.planned == len(vals)
        assert abs(r.avg_planned_days - sum(vals) / len(vals)) < 1e-9
        assert _rank_ok(r.p50_planned_days, vals, 0.5) and _rank_ok(r.p90_planned_days, vals, 0.9)
