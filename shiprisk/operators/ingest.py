"""Feed ingestion logic: which manifest entries load, which rows they append,
and an audit of every entry.

A batch whose entries name any type other than exactly ``shipments`` or
``suppliers`` is rejected whole. Inside accepted batches a file loads whole or
not at all: a missing file (no lines) or a file with any bad row is skipped
and the batch goes on. An entry listed twice loads twice; appends never
deduplicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk import schemas
from shiprisk.sources.feeds import FEED_TYPES, data_lines, listed_paths, parse_lines


def batch_acceptance(manifest: DataFrame) -> DataFrame:
    """Per batch: accepted when every entry names a known feed type."""
    known = F.col("feed_type").isin(list(FEED_TYPES))
    return manifest.groupBy("batch_id").agg(F.bool_and(F.coalesce(known, F.lit(False))).alias("accepted"))


def parsed_files(manifest: DataFrame, lines: DataFrame, feed_type: str) -> DataFrame:
    """Data rows, parsed with ``feed_type``'s schema, of paths listed under it."""
    return parse_lines(lines.join(listed_paths(manifest, feed_type), "path", "left_semi"), feed_type)


def file_outcomes(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed (feed_type, path) of a known type: whether the file has
    lines, its data rows and its bad rows."""
    present = lines.groupBy("path").agg(F.count(F.lit(1)).alias("__lines"))
    per_type = []
    for feed_type in FEED_TYPES:
        stats = (parsed_files(manifest, lines, feed_type)
                 .groupBy("path")
                 .agg(F.count(F.lit(1)).alias("data_rows"), F.count_if("is_bad").alias("bad_rows")))
        listed = listed_paths(manifest, feed_type).withColumn("feed_type", F.lit(feed_type))
        per_type.append(listed.join(stats, "path", "left"))
    outcomes = per_type[0].unionByName(per_type[1])
    return (outcomes.join(present, "path", "left")
            .select("feed_type", "path",
                    F.col("__lines").isNotNull().alias("has_lines"),
                    F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                    F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")))


def feed_file_audit(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Outcome of every manifest row: ``rejected``, ``missing``, ``bad_rows`` or
    ``loaded``, with rows loaded and bad rows found."""
    entries = manifest.select("batch_id", "feed_type", "path")
    audit = (entries.join(batch_acceptance(manifest), "batch_id", "left")
             .join(file_outcomes(manifest, lines), ["feed_type", "path"], "left"))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(~F.coalesce("has_lines", F.lit(False)), F.lit("missing"))
              .when(F.col("bad_rows") > 0, F.lit("bad_rows"))
              .otherwise(F.lit("loaded")))
    return audit.select(
        "batch_id", "feed_type", "path", status.alias("status"),
        F.when(status == "loaded", F.col("data_rows")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.when(status == "loaded", F.lit(0)).when(status == "bad_rows", F.col("bad_rows"))
        .cast("long").alias("bad_rows"),
    )


def _table_rows(parsed: DataFrame, feed_type: str, stamp) -> DataFrame:
    table = schemas.FEED_TABLES[feed_type]
    stamped = parsed.withColumn("ingested_at", F.lit(stamp).cast("timestamp_ntz"))
    return stamped.select("path", *[F.col(c).cast(t).alias(c) for c, t in schemas.TABLE_COLUMNS[table]])


def good_file_rows(manifest: DataFrame, lines: DataFrame, feed_type: str, stamp: dt.datetime) -> DataFrame:
    """Rows of every distinct good file listed under ``feed_type``, stamped
    with ``stamp``, in the raw table's column order plus ``path``."""
    parsed = parsed_files(manifest, lines, feed_type)
    bad = parsed.where("is_bad").select("path").distinct()
    return _table_rows(parsed.join(bad, "path", "left_anti"), feed_type, stamp)


def manifest_load_rows(audit: DataFrame, manifest: DataFrame, lines: DataFrame, feed_type: str,
                       stamp: dt.datetime) -> DataFrame:
    """Rows appended for ``feed_type`` by a manifest run: one copy of a file's
    rows for every loaded entry naming it, with the entry's ``batch_id``."""
    loaded = audit.where((F.col("status") == "loaded") & (F.col("feed_type") == feed_type)) \
        .select("batch_id", "path")
    rows = _table_rows(parsed_files(manifest, lines, feed_type), feed_type, stamp)
    return loaded.join(rows, "path", "inner")


def manifest_totals(audit: DataFrame) -> DataFrame:
    """Per accepted batch and feed type with a loaded file: entries and rows loaded."""
    return (audit.where(F.col("status") == "loaded")
            .groupBy("batch_id", "feed_type")
            .agg(F.count(F.lit(1)).alias("files_loaded"), F.sum("rows_loaded").cast("long").alias("rows_loaded")))


def feed_row_validation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every bad data row of each listed file, once per known type it is listed under."""
    bad = []
    for feed_type in FEED_TYPES:
        parsed = parsed_files(manifest, lines, feed_type).where("is_bad")
        bad.append(parsed.select(F.lit(feed_type).alias("feed_type"), "path", "line_no", "line",
                                 "reason", "bad_column"))
    return bad[0].unionByName(bad[1])


def data_row_count(lines: DataFrame) -> DataFrame:
    return data_lines(lines).groupBy("path").count()
