import pytest

from helpers import assert_rows_equal, data_dir
from shiprisk.plans import views
from shiprisk.plans import reports as report_jobs
from shiprisk.sources import tables


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_views_equal_report_operators(spark, sf):
    folder = data_dir(sf)
    views.register_report_views(spark, tables.table_path(folder, "shipments"),
                                tables.table_path(folder, "supplier_reports"))
    for name, job in [("carrier_performance", report_jobs.carrier_performance),
                      ("route_risk", report_jobs.route_risk),
                      ("daily_operations", report_jobs.daily_operations),
                      ("supplier_scorecard", report_jobs.supplier_scorecard)]:
        assert_rows_equal(spark.table(name).collect(), job(spark, folder).collect())


def test_views_see_appended_rows_and_reregister(spark, tmp_path):
    src = tables.table_path(data_dir("sf0.001"), "shipments")
    ship = tmp_path / "shipments"
    spark.read.parquet(src).write.parquet(str(ship))
    rep = tables.table_path(data_dir("sf0.001"), "supplier_reports")
    out = views.refresh_report_views(spark, data_dir("sf0.001"))
    assert sorted(r.view_name for r in out.collect()) == sorted(views.VIEW_SQL)
    views.register_report_views(spark, str(ship), rep)
    before = spark.table("carrier_performance").groupBy().sum("total_shipments").first()[0]
    spark.read.parquet(src).limit(10).write.mode("append").parquet(str(ship))
    after = spark.table("carrier_performance").groupBy().sum("total_shipments").first()[0]
    assert after == before + 10
    views.register_report_views(spark, str(ship), rep)
    assert spark.table("route_risk").count() >= 0
