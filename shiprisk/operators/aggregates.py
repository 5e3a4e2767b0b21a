"""Aggregation helpers that stay exact and skew-safe on large tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as a value (NULL matches NULL)."""
    renamed = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def weighted_median(counts: DataFrame, keys: list[str], value: str, weight: str, alias: str) -> DataFrame:
    """Exact median per group from (group, value, count) rows with distinct
    values per group; NULL values are ignored. Cumulative counts over the
    sorted values locate the middle ranks; the window sorts one group's
    distinct values and can spill to disk."""
    v = F.col(value)
    rows = counts.where(v.isNotNull()).select(*keys, value, F.col(weight).alias("__c"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = group.orderBy(F.asc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (rows
              .withColumn("__cum", F.sum("__c").over(running))
              .withColumn("__n", F.sum("__c").over(group))
              .withColumn("__prev", F.col("__cum") - F.col("__c")))
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__prev") < rank) & (rank <= F.col("__cum")), v))

    picked = ranked.groupBy(*keys).agg(at(lo_rank).alias("__lo"), at(hi_rank).alias("__hi"))
    return picked.select(*keys, (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * 0.5).alias(alias))
