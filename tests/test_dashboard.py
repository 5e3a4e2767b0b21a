import pytest

from helpers import assert_matches_sql, assert_rows_equal, data_dir
from shiprisk.operators import dashboard as D
from shiprisk.plans import dashboard as jobs

CASES = [
    (jobs.filter_shipments, D.FILTER_SHIPMENTS_SQL),
    (jobs.kpi_summary, D.KPI_SUMMARY_SQL),
    (jobs.carrier_disruption_rate, D.CARRIER_DISRUPTION_RATE_SQL),
    (jobs.risk_histogram, D.RISK_HISTOGRAM_SQL),
    (jobs.daily_disruption_trend, D.DAILY_DISRUPTION_TREND_SQL),
    (jobs.route_risk_heatmap, D.ROUTE_RISK_HEATMAP_SQL),
    (jobs.filter_options, D.FILTER_OPTIONS_SQL),
    (jobs.dashboard_batch_kpis, D.BATCH_KPIS_SQL),
    (jobs.dashboard_batch_carrier_rates, D.BATCH_CARRIER_RATES_SQL),
    (jobs.dashboard_batch_histograms, D.BATCH_HISTOGRAMS_SQL),
    (jobs.dashboard_batch_trends, D.BATCH_TRENDS_SQL),
    (jobs.dashboard_batch_heatmaps, D.BATCH_HEATMAPS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, data_dir(sf)), sql, data_dir(sf))


def test_empty_list_keeps_nothing_and_none_keeps_all(spark):
    s = spark.read.parquet(data_dir("sf0.001") + "/shipments.parquet")
    assert D.filter_shipments(s, [], None).count() == 0
    assert D.filter_shipments(s, None, None).count() == s.count()


def test_kpi_on_empty_selection(spark):
    s = spark.read.parquet(data_dir("sf0.001") + "/shipments.parquet")
    assert_rows_equal(D.kpi_summary(D.filter_shipments(s, [], [])).collect(), [(0, None, None, 0)])


def test_histogram_counts_sum_to_in_range_rows(spark):
    s = spark.read.parquet(data_dir("sf0.01") + "/shipments.parquet")
    h = D.risk_histogram(s).collect()
    assert len(h) == 50
    from shiprisk.functions import clean_double
    r = clean_double("risk_score")
    assert sum(x.shipments for x in h) == s.where(r.between(0, 1)).count()


def test_wide_heatmap_matches_long(spark):
    s = spark.read.parquet(data_dir("sf0.01") + "/shipments.parquet")
    long = {(r.origin, r.destination): r.avg_risk for r in D.route_risk_heatmap(s).collect()}
    wide = D.route_risk_heatmap_wide(s).collect()
    seen = 0
    for row in wide:
        d = row.asDict()
        origin = d.pop("origin")
        for dest, v in d.items():
            if (origin, dest) in long:
                seen += 1
                assert v == pytest.approx(long[(origin, dest)]) if v is not None else long[(origin, dest)] is None
            else:
                assert v is None
    assert seen == len(long)


def test_twenty_thousand_selections(spark):
    s = spark.read.parquet(data_dir("sf0.001") + "/shipments.parquet")
    filters = spark.range(20_000).selectExpr(
        "id AS filter_id", "IF(id % 2 = 0, NULL, array('Polar Parcel', 'Polar Parcel', NULL)) AS carriers",
        "IF(id % 3 = 0, NULL, array('CN', 'VN')) AS origins", "id / 20000 AS risk_threshold")
    found = {r.filter_id: tuple(r)[1:] for r in D.batch_kpis(s, filters).collect()}
    assert len(found) == 20_000
    for i in (0, 1, 2, 3, 9_999, 10_000, 19_999):
        chosen = D.filter_shipments(s, ["Polar Parcel"] if i % 2 else None, ["CN", "VN"] if i % 3 else None)
        assert_rows_equal([found[i]], D.kpi_summary(chosen, i / 20000).collect())


def test_selections_do_not_broadcast_the_compact_table(spark):
    """It is small as a file, but not with its rows copied in memory."""
    compact = spark.createDataFrame([("A", "US", 1)], "carrier string, origin string, n int")
    filters = spark.createDataFrame([(1, ["A"], None)], "filter_id int, carriers array<string>, origins array<string>")
    selected = D._select(compact, filters)
    assert "BroadcastExchange" not in selected._jdf.queryExecution().executedPlan().toString()
    assert [(r.filter_id, r.n) for r in selected.collect()] == [(1, 1)]
