"""Append-only versioned tables.

Each write goes to a new folder and is then recorded in a commit log (an
append-only Parquet table). Readers take the newest committed version, so a
write that failed half-way is never seen and nothing is ever deleted or
overwritten: a repeated write of the same version simply commits again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = f"{root.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    df.sparkSession.createDataFrame([(int(version), path)], "version long, path string") \
        .write.mode("append").parquet(_log(root))
    return path


def latest_path(spark: SparkSession, root: str) -> str | None:
    try:
        row = spark.read.parquet(_log(root)).orderBy(F.desc("version"), F.desc("path")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row.path if row else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_path(spark, root)
    if path is None:
        return None
    return spark.read.parquet(path)
