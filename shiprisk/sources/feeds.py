"""CSV feed parsing with built-in Spark expressions.

A feed file is a set of ``(path, line_no, line)`` rows: line 1 is a header
and every later non-empty line is a data row. Fields are split on commas
outside double quotes, a doubled quote inside quotes is a literal quote, and
an empty field is NULL. Fields bind to the feed schema by position.

Parsing is a projection over lines, so it runs in parallel over any number of
files; nothing is collected to the driver and no Python UDF is involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk import schemas

#: One field per match, each preceded by a comma (the line gets a leading comma):
#: a quoted field with doubled quotes inside, or any run of non-comma characters.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
#: A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: A date, or a date and a 24-hour time with seconds.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( (([01][0-9]|2[0-3])):([0-5][0-9]):([0-5][0-9]))?$"

FEED_TYPES = ("shipments", "suppliers")


def split_fields(line: Column) -> Column:
    """Array of the line's fields, unquoted; empty fields become NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(f == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def parse_timestamp(text: Column) -> Column:
    """A ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp;
    NULL when malformed or not a real calendar time."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_PATTERN, i)

    has_time = part(4) != ""
    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        F.when(has_time, part(6).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(7).cast("int")).otherwise(F.lit(0)),
        F.when(has_time, part(8).cast("decimal(16,6)")).otherwise(F.lit(0).cast("decimal(16,6)")),
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN), ts)


def parse_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(dtype, T.DoubleType):
        return parse_number(text)
    return text


def data_lines(lines: DataFrame) -> DataFrame:
    """Data rows of feed files: non-empty lines after the header."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_lines(lines: DataFrame, feed_type: str) -> DataFrame:
    """Typed fields of each data line of ``feed_type`` feeds plus validation.

    Adds the feed columns, ``n_fields``, ``is_bad``, ``reason``
    (``field_count`` or ``bad_value``) and ``bad_column`` (first column, in
    feed order, whose non-empty text does not parse as its type)."""
    columns = schemas.FEED_COLUMNS[feed_type]
    expected = len(columns)
    fields = data_lines(lines).withColumn("__f", split_fields(F.col("line")))
    typed, failed = [], []
    for i, (name, dtype) in enumerate(columns):
        text = F.get(F.col("__f"), i)
        value = _typed(text, dtype)
        typed.append(value.alias(name))
        failed.append((name, text.isNotNull() & value.isNull()))
    n_fields = F.size("__f")
    value_bad = reduce(lambda a, b: a | b, [c for _, c in failed])
    first_bad = F.coalesce(*[F.when(c, F.lit(name)) for name, c in failed])
    count_bad = n_fields != F.lit(expected)
    return fields.select(
        "path", "line_no", "line", *typed,
        n_fields.alias("n_fields"),
        (count_bad | value_bad).alias("is_bad"),
        F.when(count_bad, F.lit("field_count")).when(value_bad, F.lit("bad_value")).alias("reason"),
        F.when(~count_bad & value_bad, first_bad).alias("bad_column"),
    ).drop("__f")


def listed_paths(manifest: DataFrame, feed_type: str) -> DataFrame:
    """Distinct paths listed under exactly ``feed_type``."""
    return manifest.where(F.col("feed_type") == F.lit(feed_type)).select("path").distinct()


def read_feed(manifest: DataFrame, lines: DataFrame, feed_type: str) -> DataFrame:
    """Every data row of the files listed under ``feed_type`` that have lines:
    ``path``, ``line_no``, the typed feed columns and ``is_bad``."""
    files = lines.join(listed_paths(manifest, feed_type), "path", "left_semi")
    names = [c for c, _ in schemas.FEED_COLUMNS[feed_type]]
    return parse_lines(files, feed_type).select("path", "line_no", *names, "is_bad")
