import pytest

from helpers import assert_matches_sql, data_dir
from shiprisk.operators import reports
from shiprisk.plans import reports as report_jobs

CASES = [
    (report_jobs.with_disrupted, reports.WITH_DISRUPTED_SQL),
    (report_jobs.carrier_performance, reports.CARRIER_PERFORMANCE_SQL),
    (report_jobs.route_risk, reports.ROUTE_RISK_SQL),
    (report_jobs.daily_operations, reports.DAILY_OPERATIONS_SQL),
    (report_jobs.supplier_scorecard, reports.SUPPLIER_SCORECARD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, data_dir(sf)), sql, data_dir(sf))


@pytest.mark.parametrize("job,sql", CASES[2:], ids=[c[0].__name__ for c in CASES[2:]])
def test_report_order(spark, job, sql):
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"), ordered=True)
