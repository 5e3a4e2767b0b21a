"""Ordered-window building blocks that stay parallel when one key is huge.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task;
with one carrier holding a third of all shipments that task holds a third of
the table. The operators here split each key into bounded pieces instead:

* ``ordered_frames`` evaluates ``ROWS BETWEEN n-1 PRECEDING AND CURRENT ROW``
  frames. Rows of large keys are counted per time bucket in a small table, whose
  running counts group consecutive buckets into blocks of a bounded number of
  rows; the buckets holding the last ``n-1`` rows before a block are copied
  into it as a halo. The blocks are broadcast, and the table is shuffled once,
  by (key, block).
* ``row_positions`` numbers the rows of each key in order from per-bucket
  offsets and a ``row_number`` inside each bucket (used for seeded ranks).
* ``rolling_time`` evaluates a ``(t - width, t]`` time frame by splitting it
  into the current time unit, whole units in between (from a small per-unit
  table) and the tail of the unit ``width`` earlier, so each task holds one
  key's rows of a single unit plus two shifted copies.
* ``rolling_width`` does the same for a single width with one shuffle, for very many keys.
* ``running_totals`` gives global running sums over distinct ordered values
  from quantile ranges, without a single-partition window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions import epoch_micros
from shiprisk.session import checkpoint_dir

#: Rows per block for block-wise row frames.
BLOCK_ROWS = 200_000
#: Rows that a task sorts at most, about.
TASK_ROWS = 250_000
#: Width of the time buckets used to number rows: one hour.
BUCKET_MICROS = 3_600_000_000
_LAST_BUCKET = 2**62


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _order_exprs(order_cols: list[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in order_cols]


def row_positions(df: DataFrame, keys: list[str], order_cols: list, time_col: str | None = None,
                  bucket_micros: int = BUCKET_MICROS, pos: str = "__pos", bucket: Column | None = None,
                  keep_null_keys: bool = False, count_source: DataFrame | None = None) -> DataFrame:
    """Add ``pos``: the 0-based place of each row among the rows of its key when
    sorted by ``order_cols`` (names sort ascending with NULLs last; Columns are
    used as given).

    ``bucket`` must be a coarse, order-preserving key of the sort order: rows in
    a lower bucket always sort first. By default it is the hour of ``time_col``
    (which must then lead the order), with NULL times in a last bucket. Rows
    with a NULL key get a NULL position unless ``keep_null_keys``.

    ``count_source`` may supply the same rows' keys and bucket columns from a
    cheaper plan (for example the raw table when ``df`` is derived from it row
    for row), so counting does not recompute ``df``.
    """
    if bucket is None:
        first = order_cols[0]
        assert time_col is not None and (first == time_col), "the time column must lead the order"
        bucket = F.coalesce(F.floor(epoch_micros(time_col) / F.lit(bucket_micros)).cast("long"),
                            F.lit(_LAST_BUCKET))
    order = [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_cols]
    null_key = _any_null(keys) if keys and not keep_null_keys else F.lit(False)
    keyed = df.withColumn("__bucket", bucket)
    parts = keys + ["__bucket"]
    counted = keyed if count_source is None else count_source.withColumn("__bucket", bucket)
    counts = counted.where(~null_key).groupBy(*parts).agg(F.count(F.lit(1)).alias("__bn"))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    offsets = counts.withColumn(
        "__start",
        F.sum("__bn").over(by_key.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("__bn"),
    ).drop("__bn")
    # Rows with a NULL key stay in the same plan (no side branch that would
    # recompute the input); the left join leaves their position NULL.
    numbered = keyed.withColumn("__within", F.row_number().over(Window.partitionBy(*parts).orderBy(*order)) - 1)
    if keep_null_keys and keys:
        from shiprisk.operators.aggregates import null_safe_join
        placed = null_safe_join(numbered, offsets, parts, "left")
    else:
        placed = numbered.join(offsets, parts, "left")
    position = F.when(~null_key, F.col("__start") + F.col("__within"))
    return placed.withColumn(pos, position.cast("long")).drop("__start", "__within", "__bucket")


def rolling_time(df: DataFrame, keys: list[str], time_col: str, value_col: str,
                 widths: dict[str, int], unit_micros: int = BUCKET_MICROS) -> DataFrame:
    """Count and sum of non-null ``value_col`` over each row's ``(t - w, t]``.

    ``widths`` maps an output suffix to a window width in microseconds, which
    must be a multiple of ``unit_micros``. Adds ``<value_col>_n_<suffix>`` and
    ``<value_col>_sum_<suffix>``. Only rows with non-null keys and time are
    returned.

    For a row at t in unit u with offset o, and k = w / unit:
        frame = rows of unit u with time <= t
              + all rows of units u-k+1 .. u-1
              + rows of unit u-k with offset > o
    The middle term and the total of unit u-k come from a per-unit table, and
    the first and last terms from one running sum over the rows of unit u
    together with the rows of unit u-k shifted forward by k units.
    """
    for w in widths.values():
        if w % unit_micros:
            raise ValueError("window widths must be whole units")
    micros = epoch_micros(time_col)
    original = df.columns
    rows = (df.where(~_any_null(keys + [time_col]))
            .withColumn("__u", F.floor(micros / F.lit(unit_micros)).cast("long"))
            .withColumn("__off", micros - F.col("__u") * F.lit(unit_micros))
            .withColumn("__has", F.when(F.col(value_col).isNotNull(), F.lit(1)).otherwise(F.lit(0)))
            .withColumn("__val", F.coalesce(F.col(value_col), F.lit(0.0))))

    units = rows.groupBy(*keys, "__u").agg(F.sum("__has").alias("__un"), F.sum("__val").alias("__us"))
    by_unit = Window.partitionBy(*keys).orderBy("__u")
    # Whole units strictly between u-k and u come from two running totals
    # (through u-1 minus through u-k), which Spark keeps incrementally; a
    # sliding frame would re-add up to k-1 units for every row.
    before = by_unit.rangeBetween(Window.unboundedPreceding, -1)
    unit_cols = [F.sum("__un").over(before).alias("__cum_n"), F.sum("__us").over(before).alias("__cum_s")]
    for name, w in widths.items():
        k = w // unit_micros
        upto_far = by_unit.rangeBetween(Window.unboundedPreceding, -k)
        far = by_unit.rangeBetween(-k, -k)
        unit_cols += [F.sum("__un").over(upto_far).alias(f"__upto_n_{name}"),
                      F.sum("__us").over(upto_far).alias(f"__upto_s_{name}"),
                      F.sum("__un").over(far).alias(f"__far_n_{name}"),
                      F.sum("__us").over(far).alias(f"__far_s_{name}")]
    units = units.select(*keys, "__u", *unit_cols)
    for name in widths:
        units = units.withColumns({
            f"__mid_n_{name}": F.coalesce("__cum_n", F.lit(0)) - F.coalesce(f"__upto_n_{name}", F.lit(0)),
            f"__mid_s_{name}": F.coalesce("__cum_s", F.lit(0.0)) - F.coalesce(f"__upto_s_{name}", F.lit(0.0)),
        })
    units = units.select(*keys, "__u", *[c for name in widths for c in
                                         (f"__mid_n_{name}", f"__mid_s_{name}", f"__far_n_{name}", f"__far_s_{name}")])

    # Each row appears once as itself and, if it has a value, once per width,
    # shifted k units forward, where it is the reference tail of a later unit.
    kinds = [F.struct(F.lit("own").alias("kind"), F.col("__u").alias("u"))]
    for name, w in widths.items():
        kinds.append(F.struct(F.lit(name).alias("kind"), (F.col("__u") + w // unit_micros).alias("u")))
    tagged = rows.select(*keys, "__off", "__has", "__val",
                         F.struct(F.lit(True).alias("__own"), *[F.col(c) for c in original if c not in keys]).alias("__row"),
                         F.explode(F.when(F.col("__has") == 1, F.array(*kinds)).otherwise(F.array(kinds[0]))).alias("__t"))
    tagged = tagged.select(*keys, "__off", "__has", "__val",
                           F.col("__t.kind").alias("__kind"), F.col("__t.u").alias("__u"),
                           F.when(F.col("__t.kind") == "own", F.col("__row")).alias("__row"))
    upto = Window.partitionBy(*keys, "__u").orderBy("__off") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def running(kind: str, col: str) -> Column:
        return F.sum(F.when(F.col("__kind") == kind, F.col(col)).otherwise(0)).over(upto)

    sums = [running("own", "__has").alias("__own_n"), running("own", "__val").alias("__own_s")]
    for name in widths:
        sums += [running(name, "__has").alias(f"__ref_n_{name}"), running(name, "__val").alias(f"__ref_s_{name}")]
    own = tagged.select("*", *sums).where(F.col("__kind") == "own")
    own = own.join(units, keys + ["__u"], "inner")

    out = []
    for name in widths:
        n = (F.col("__own_n") + F.coalesce(F.col(f"__mid_n_{name}"), F.lit(0))
             + F.coalesce(F.col(f"__far_n_{name}"), F.lit(0)) - F.col(f"__ref_n_{name}"))
        s = (F.col("__own_s") + F.coalesce(F.col(f"__mid_s_{name}"), F.lit(0.0))
             + F.coalesce(F.col(f"__far_s_{name}"), F.lit(0.0)) - F.col(f"__ref_s_{name}"))
        out += [n.cast("long").alias(f"{value_col}_n_{name}"), s.alias(f"{value_col}_sum_{name}")]
    return own.select(*[F.col(c if c in keys else f"__row.{c}").alias(c) for c in original], *out)


def rolling_width(df: DataFrame, keys: list[str], time_col: str, value_col: str, micros: int) -> DataFrame:
    """Add ``n`` and ``total``: count and sum of non-null ``value_col`` over each row's ``(t - micros, t]``.

    Time is cut into periods of this very width, so a frame reaches into one earlier period only. Its
    values are copied forward by the width; what the frame has left behind of them is taken off. So one
    shuffle by key and period is enough, whatever the number of keys. Rows with a NULL key or time are left out.
    """
    at = epoch_micros(time_col)
    period = F.floor(at / F.lit(micros)).cast("long")
    copies = F.when(F.col(value_col).isNotNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = df.where(~_any_null(keys + [time_col])).select("*", F.explode(copies).alias("__moved")).withColumns({
        "__period": period + F.col("__moved"), "__at": at + F.col("__moved") * F.lit(micros)})
    whole = Window.partitionBy(*keys, "__period")
    upto = whole.orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moved = F.col("__moved") == 1

    def within(value: Column) -> Column:
        earlier = F.sum(F.when(moved, value).otherwise(0)).over(whole)
        return earlier + F.sum(F.when(moved, -value).otherwise(value)).over(upto)

    one = F.when(F.col(value_col).isNotNull(), 1).otherwise(0)
    return rows.select(*df.columns, "__moved", within(one).alias("n"), within(F.coalesce(value_col, F.lit(0.0))).alias("total")) \
        .where("__moved = 0").drop("__moved")


#: Buckets for global running totals; the bucket table is broadcast, so this bounds its size.
RUNNING_BUCKETS = 256


def running_totals(df: DataFrame, order_col: str, value_cols: list[str],
                   buckets: int = RUNNING_BUCKETS) -> DataFrame:
    """Add ``<c>_le``: the sum of ``c`` over all rows whose ``order_col`` is at
    most this row's, for a table with distinct, non-null ``order_col`` values.

    Rows are cut into at most ``buckets`` ranges at approximate quantiles;
    range totals give each range's starting offset and a window inside each
    range finishes the sum, so no task sees more than one range.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.stat.approxQuantile(order_col, probs, 1.0 / (4 * buckets))))
    finite = [c for c in cuts if c not in (float("-inf"), float("inf"))] or [0.0]
    splits = [float("-inf")] + finite + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order_col, outputCol="__rb",
                          handleInvalid="keep").transform(df.withColumn(order_col, F.col(order_col).cast("double")))
    totals = bucketed.groupBy("__rb").agg(*[F.sum(c).alias(f"__t_{c}") for c in value_cols])
    before = Window.orderBy("__rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__rb", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                      for c in value_cols])
    inside = Window.partitionBy("__rb").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = bucketed.join(F.broadcast(offsets), "__rb", "inner")
    return joined.select(*df.columns, *[(F.col(f"__o_{c}") + F.sum(c).over(inside)).alias(f"{c}_le")
                                        for c in value_cols])


#: Time buckets per entry of the block table at most; keeps the blocks compared with each row few.
SPAN_BUCKETS = 512


def spread_rows(rows: DataFrame, by: list[str], n: int, task_rows: int) -> DataFrame:
    """Partition ``n`` rows by ``by`` into pieces whose size does not grow with the table.

    Tables that the session's number of shuffle partitions cuts finely enough are left as they are."""
    pieces = -(-n // task_rows)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(pieces, *by) if pieces > usual else rows


def place_in_blocks(df: DataFrame, keys: list[str], time_col: str, halo: int, block_rows: int = BLOCK_ROWS,
                    bucket_micros: int = BUCKET_MICROS,
                    count_source: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Give every row its block, and shuffle large tables by key and block into pieces of bounded size.

    Only keys of more than ``block_rows`` rows are cut. Their time buckets are counted, consecutive
    buckets form blocks, and every bucket that holds one of the ``halo`` rows before a later
    block's start also goes to that block. The table of blocks is small and is broadcast: it has
    an entry for each block and, per cut key, for each ``SPAN_BUCKETS`` time buckets.

    Adds ``__target`` (the block; spread negative numbers for NULL keys), ``__own`` (false for
    copies in a halo) and ``__block_start`` (rows of the key before the block). Also returns the
    blocks of the cut keys: ``keys`` and ``__target``.
    """
    bucket = F.coalesce(F.floor(epoch_micros(time_col) / F.lit(bucket_micros)).cast("long"), F.lit(_LAST_BUCKET))
    null_key = _any_null(keys)
    source = (df if count_source is None else count_source).where(~null_key)
    large = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > block_rows).drop("__n")
    counts = source.join(F.broadcast(large), keys, "left_semi") \
        .groupBy(*keys, bucket.alias("__bucket")).agg(F.count(F.lit(1)).alias("__bn"))
    by_key = Window.partitionBy(*keys).orderBy("__bucket")
    counts = counts.withColumn(
        "__start", F.sum("__bn").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__bn"))
    counts = counts.withColumn("__block", F.floor(F.col("__start") / F.lit(block_rows)).cast("long"))
    # The bucket table (large keys x time buckets) feeds several small plans below;
    # checkpointing it to the shared folder computes it once and cuts lineage.
    checkpoint_dir(df.sparkSession)
    counts = counts.checkpoint(eager=True)
    blocks = counts.groupBy(*keys, F.col("__block").alias("__target")).agg(F.min("__start").alias("__block_start"))
    # Candidate later blocks for each bucket: a block has at least one row, so
    # only the next ``halo`` blocks can start within ``halo`` rows of its end.
    ahead = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(halo))).alias("__ahead")) \
        .withColumn("__target", F.col("__block") + F.col("__ahead")).join(blocks, keys + ["__target"], "inner") \
        .where((F.col("__ahead") == 0) | (F.col("__block_start") < F.col("__start") + F.col("__bn") + F.lit(halo)))
    span = F.floor(F.col("__bucket") / F.lit(SPAN_BUCKETS)).cast("long")
    entries = ahead.groupBy(*[F.col(k).alias(f"__key_{k}") for k in keys], span.alias("__in_span"), "__target",
                            (F.col("__ahead") == 0).alias("__own"), "__block_start") \
        .agg(F.min("__bucket").alias("__low"), F.max("__bucket").alias("__high"))
    here = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__key_{k}") for k in keys])
    placed = df.withColumn("__bucket", bucket).withColumn("__span", span).join(
        F.broadcast(entries), here & (F.col("__span") == F.col("__in_span"))
        & F.col("__bucket").between(F.col("__low"), F.col("__high")), "left")
    spread = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1024))
    placed = placed.select(
        *df.columns, F.when(null_key, spread).otherwise(F.coalesce("__target", F.lit(0))).alias("__target"),
        F.coalesce("__own", F.lit(True)).alias("__own"), F.coalesce("__block_start", F.lit(0)).alias("__block_start"))
    placed = spread_rows(placed, [*keys, "__target"], (df if count_source is None else count_source).count(),
                         TASK_ROWS)
    return placed, blocks.drop("__block_start")


def block_frames(placed: DataFrame, keys: list[str], order_cols: list[str], outputs: dict,
                 position_col: str | None = None) -> DataFrame:
    """Window expressions per key for rows from ``place_in_blocks``; see ``ordered_frames``."""
    spec = Window.partitionBy(*keys, "__target").orderBy(*_order_exprs(order_cols))
    valid = ~_any_null(keys)
    cols = {name: F.when(valid, fn(spec)) for name, fn in outputs.items()}
    if position_col:
        # all copies in the halo come before the block's own rows
        halo_rows = F.sum(F.when(F.col("__own"), 0).otherwise(1)).over(
            spec.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cols[position_col] = F.when(valid, F.col("__block_start") + F.row_number().over(spec) - 1 - halo_rows) \
            .cast("long")
    computed = placed.select("*", *[c.alias(n) for n, c in cols.items()])
    return computed.where(F.col("__own")).drop("__target", "__own", "__block_start")


def ordered_frames(df: DataFrame, keys: list[str], order_cols: list[str], time_col: str, halo: int,
                   outputs: dict, block_rows: int = BLOCK_ROWS, bucket_micros: int = BUCKET_MICROS,
                   count_source: DataFrame | None = None, position_col: str | None = None) -> DataFrame:
    """Row-frame window expressions per key with one shuffle of the table.

    Rows of a key are ordered by ``order_cols`` (NULLs last; ``order_cols[0]``
    is ``time_col``) and cut into blocks by ``place_in_blocks``. One window partition per
    (key, block) then evaluates ``outputs`` (``name -> fn(WindowSpec)``, frames
    reaching at most ``halo`` rows back) for the block's own rows.

    With ``position_col`` the row's 0-based place in its key's order is added.
    Rows with a NULL key get NULL outputs (and position).
    """
    assert order_cols[0] == time_col
    placed, _ = place_in_blocks(df, keys, time_col, halo, block_rows, bucket_micros, count_source)
    return block_frames(placed, keys, order_cols, outputs, position_col)
