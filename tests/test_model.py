import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from shiprisk.operators import features as FT
from shiprisk.plans import model as jobs


@pytest.fixture(scope="module")
def labelled(spark):
    return jobs.labelled(spark, data_dir("sf0.001")).persist()


def test_best_iteration_patience():
    losses = [5, 4, 3, 3.5] + [3.2] * 60
    assert jobs.best_iteration(losses, patience=50) == 3
    assert jobs.best_iteration([1.0], patience=50) == 1


def test_backtest_knows_only_earlier_loads(spark, labelled):
    cols = FT.feature_columns(labelled)
    start, end = dt.date(2026, 1, 1), dt.date(2026, 4, 1)
    found = jobs.backtest(labelled, cols, start, end)
    early, late = F.col("ingested_at") < F.lit(start), F.col("ship_date").between("2026-01-01", "2026-03-31 23:59:59.999999")
    counts = labelled.agg(F.count_if(early), F.count_if(late), F.count_if(late & (F.col("disrupted") == 1))).first()
    assert found[:3] == tuple(counts)
    assert all(0 <= x <= 1 for x in found[3:]) and found[5] > 0
    # neither later loads nor the outcomes of the tested quarter reach the model
    assert jobs.backtest(labelled.where(early | late), cols, start, end) == found
    untrained = jobs.backtest(labelled.where(late & ~early), cols, start, end)
    assert untrained[0] == 0 and untrained[3] == 0.5 and untrained[5:] == (0.0, 0.0)
