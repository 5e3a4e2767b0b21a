import random

import pytest

from helpers import data_dir
from shiprisk.plans import model as jobs


def test_recall_threshold_is_the_greatest(spark):
    draw = random.Random(5)
    rows = [(int(draw.random() < 0.3), round(draw.random(), 2)) for _ in range(500)]
    found = jobs.recall_threshold(spark.createDataFrame(rows, "disrupted int, probability double"))
    recall = lambda t: sum(y and p >= t for y, p in rows) / sum(y for y, _ in rows)
    assert found == max(p for _, p in rows if recall(p) >= 0.84)


def test_threshold_job_catches_disruptions_it_has_not_seen(spark):
    r = jobs.high_recall_threshold(spark, data_dir("sf0.01")).first()
    assert r.validation_recall >= 0.84 and abs(r.test_recall - 0.84) < 0.06
    assert r.test_precision > 0.14 and 0 < r.flagged_share < 1
