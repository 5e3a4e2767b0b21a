import pytest

from helpers import  data_dir, duck
from shiprisk.operators.sequence import running_totals
from shiprisk.plans import metrics as jobs


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_auc_within_bound(spark, sf):
    exact = jobs.roc_auc(spark, data_dir(sf)).first()
    approx = jobs.approx_roc_auc(spark, data_dir(sf)).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.roc_auc - exact.roc_auc) <= 0.01


def test_running_totals_many_buckets(spark):
    df = spark.range(5000).selectExpr("cast(id * 7 % 5003 as double) as k", "1 as v")
    out = running_totals(df, "k", ["v"], buckets=16).collect()
    ranks = sorted(r.k for r in out)
    for r in out:
        assert r.v_le == ranks.index(r.k) + 1
