"""Continuous ingestion of CSV feed files.

Each landed file is read whole as one row (feed files are small), parsed and
validated inside that row with array functions, and only files without a bad
row are exploded into table rows. Because a file's fate is decided within its
own row, the query is stateless and can use the Parquet file sink, whose
commit log makes appends exactly-once across restarts; the file source's
log of seen files makes every file load once. Bad files go to a second
query that records them in a rejected-files table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.sources.feeds import parse_number, parse_timestamp, split_fields


def _parse_line(line: Column, feed_type: str) -> Column:
    columns = schemas.FEED_COLUMNS[feed_type]
    fields = split_fields(line)
    values, bad = [], F.size(fields) != F.lit(len(columns))
    for i, (name, dtype) in enumerate(columns):
        text = F.get(fields, i)
        if dtype.typeName() == "timestamp_ntz":
            v = parse_timestamp(text)
        elif dtype.typeName() == "double":
            v = parse_number(text)
        else:
            v = text
        bad = bad | (text.isNotNull() & v.isNull())
        values.append(v.alias(name))
    return F.struct(*values, bad.alias("__bad"))


def parsed_files(files: DataFrame, feed_type: str) -> DataFrame:
    """From (path, text) rows: path, parsed data rows and whether any is bad."""
    lines = F.split(F.col("text"), "\n")
    body = F.transform(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))),
                       lambda x: F.regexp_replace(x, "\r$", ""))
    data = F.filter(body, lambda x: x != "")
    parsed = F.transform(data, lambda x: _parse_line(x, feed_type))
    return files.select("path", parsed.alias("rows")) \
        .withColumn("has_bad", F.exists("rows", lambda r: r["__bad"]))


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream of (path, text) for every CSV file under ``landing_dir``."""
    return (spark.readStream.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .load(landing_dir)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def good_rows(parsed: DataFrame, feed_type: str) -> DataFrame:
    table = schemas.FEED_TABLES[feed_type]
    rows = parsed.where(~F.col("has_bad")).select(F.explode("rows").alias("r")).select("r.*").drop("__bad")
    stamped = rows.withColumn("ingested_at", F.current_timestamp().cast("timestamp_ntz"))
    return stamped.select(*[F.col(c).cast(t).alias(c) for c, t in schemas.TABLE_COLUMNS[table]])


def run_feed_ingest(spark: SparkSession, landing_dir: str, feed_type: str, table_path: str,
                    rejected_path: str, checkpoint_root: str, available_now: bool = True):
    """Start (or resume) the ingestion of ``feed_type`` files under
    ``landing_dir``; with ``available_now`` it processes what has landed and
    stops. Returns the two streaming queries (rows, rejected files)."""
    parsed = parsed_files(landed_files(spark, landing_dir), feed_type)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    rows = (good_rows(parsed, feed_type).writeStream.format("parquet")
            .option("path", table_path).option("checkpointLocation", f"{checkpoint_root}/rows")
            .outputMode("append").trigger(**trigger).start())
    rejected = (parsed.where("has_bad").select("path", F.size("rows").alias("data_rows"),
                                                F.size(F.filter("rows", lambda r: r["__bad"])).alias("bad_rows"),
                                                F.current_timestamp().cast("timestamp_ntz").alias("seen_at"))
                .writeStream.format("parquet").option("path", rejected_path)
                .option("checkpointLocation", f"{checkpoint_root}/rejected")
                .outputMode("append").trigger(**trigger).start())
    return rows, rejected


def ingest_landed(spark: SparkSession, landing_dir: str, feed_type: str, table_path: str,
                  rejected_path: str, checkpoint_root: str) -> None:
    """Process everything landed so far and wait for it to finish."""
    for q in run_feed_ingest(spark, landing_dir, feed_type, table_path, rejected_path, checkpoint_root):
        q.awaitTermination()
