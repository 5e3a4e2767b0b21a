"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node it knows.

    ``larger``: every node passes on its larger neighbours; otherwise its smaller ones and itself.
    """
    if larger:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    if larger:
        out = ends.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = (ends.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .union(least.select("a", F.col("m").alias("b"))))
    return out.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b): the smallest node reachable from it.

    Alternates two star steps, each a grouped minimum and an equi-join, until nothing
    changes. Every step's table is written to the shared folder. The links stay as many as
    the nodes and steps needed grow with the logarithm of their number.
    """
    # from here on, a is the larger end of a link
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = saved(_star(_star(links, larger=True), larger=False), "star")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
