"""Model features: calendar and transit features, rolling risk per carrier,
supplier report lags, the as-of supplier join and zero-fill.

Row order for per-carrier and per-supplier sequences is ship time, then
shipment id, then load time (NULLs last); the remaining columns only break
ties between rows that are otherwise equal, which keeps results independent of
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.functions import clean_double, disrupted_flag, elapsed_days, weekday_monday0
from shiprisk.operators.sequence import (BLOCK_ROWS, BUCKET_MICROS, block_frames, ordered_frames, place_in_blocks,
                                         rolling_time)
from shiprisk.session import store, work_dir

#: Row-frame sizes of the rolling risk features.
ROLLING_ROWS = (7, 30)
#: Widths in days of the time-based rolling risk features.
ROLLING_DAYS = (7, 30)
_DAY_MICROS = 86_400_000_000

SHIPMENT_ORDER = ["ship_date", "shipment_id", "ingested_at"]
_TIE_BREAK = ["origin", "destination", "expected_delivery", "weight_kg", "status", "risk_score", "supplier_id"]


def _sequence_order(df: DataFrame) -> list[str]:
    return SHIPMENT_ORDER + [c for c in _TIE_BREAK if c in df.columns and c not in SHIPMENT_ORDER]


# ------------------------------------------------------------------ calendar

def temporal_features(shipments: DataFrame) -> DataFrame:
    """Add weekday (Monday 0), month and floored 24-hour days to planned delivery."""
    return shipments.withColumns({
        "ship_dayofweek": weekday_monday0("ship_date"),
        "ship_month": F.month("ship_date").cast("int"),
        "transit_days": elapsed_days("ship_date", "expected_delivery"),
    })


TEMPORAL_FEATURES_SQL = """
SELECT shipment_id, ingested_at, ship_date,
       CAST(isodow(ship_date) - 1 AS INTEGER) AS ship_dayofweek,
       CAST(month(ship_date) AS INTEGER) AS ship_month,
       CAST(floor(date_diff('microsecond', ship_date, expected_delivery) / 86400000000.0) AS INTEGER)
           AS transit_days
FROM shipments
"""


# ------------------------------------------------------------------ rolling risk

def rolling_risk(shipments: DataFrame, sizes=ROLLING_ROWS, block_rows: int = BLOCK_ROWS,
                 bucket_micros: int = BUCKET_MICROS, position_col: str | None = None,
                 last_tie_break: str | None = None, count_source: DataFrame | None = None) -> DataFrame:
    """Add ``rolling_{n}d_risk_mean`` and ``rolling_{n}d_risk_std`` for each n:
    mean and sample standard deviation of non-null risk (NaN as NULL) over the
    carrier's current and n - 1 previous rows. NULL for a NULL carrier.

    With ``position_col`` the row's place in its carrier's order is kept under
    that name. ``last_tie_break`` names a column that orders exact copies;
    ``count_source`` may give the same rows' carriers and ship times from a cheaper plan."""
    risk = "__risk"
    df = shipments.withColumn(risk, clean_double("risk_score"))
    outputs = {}
    for n in sizes:
        outputs[f"rolling_{n}d_risk_mean"] = (lambda n: lambda w: F.avg(risk).over(w.rowsBetween(1 - n, 0)))(n)
        outputs[f"rolling_{n}d_risk_std"] = (lambda n: lambda w: F.stddev_samp(risk).over(w.rowsBetween(1 - n, 0)))(n)
    order = _sequence_order(shipments) + ([last_tie_break] if last_tie_break else [])
    source = shipments if count_source is None else count_source
    result = ordered_frames(df, ["carrier"], order, "ship_date", max(sizes) - 1, outputs,
                            block_rows=block_rows, bucket_micros=bucket_micros,
                            count_source=source.select("carrier", "ship_date"), position_col=position_col)
    return result.drop(risk)


ROLLING_RISK_SQL = """
WITH s AS (SELECT *, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS r FROM shipments),
w AS (
    SELECT shipment_id, carrier, ship_date, ingested_at,
           AVG(r) OVER w7 AS m7, STDDEV_SAMP(r) OVER w7 AS s7,
           AVG(r) OVER w30 AS m30, STDDEV_SAMP(r) OVER w30 AS s30
    FROM s
    WINDOW o AS (PARTITION BY carrier ORDER BY ship_date NULLS LAST, shipment_id NULLS LAST,
                 ingested_at NULLS LAST, origin NULLS LAST, destination NULLS LAST,
                 expected_delivery NULLS LAST, weight_kg NULLS LAST, status NULLS LAST,
                 risk_score NULLS LAST, supplier_id NULLS LAST),
           w7 AS (o ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (o ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT shipment_id, carrier, ship_date, ingested_at,
       CASE WHEN carrier IS NOT NULL THEN m7 END AS rolling_7d_risk_mean,
       CASE WHEN carrier IS NOT NULL THEN s7 END AS rolling_7d_risk_std,
       CASE WHEN carrier IS NOT NULL THEN m30 END AS rolling_30d_risk_mean,
       CASE WHEN carrier IS NOT NULL THEN s30 END AS rolling_30d_risk_std
FROM w
"""


def day_window_rolling_risk(shipments: DataFrame, days=ROLLING_DAYS,
                            unit_micros: int = BUCKET_MICROS) -> DataFrame:
    """For rows with carrier and ship time: count and mean of non-null risk over
    the carrier's rows in the true ``(t - N days, t]`` period, ties included."""
    df = shipments.withColumn("__risk", clean_double("risk_score"))
    widths = {f"{d}d": d * _DAY_MICROS for d in days}
    out = rolling_time(df, ["carrier"], "ship_date", "__risk", widths, unit_micros)
    cols = []
    for d in days:
        n, s = F.col(f"__risk_n_{d}d"), F.col(f"__risk_sum_{d}d")
        cols += [F.when(n > 0, s / n).alias(f"risk_mean_{d}d"), n.alias(f"risk_count_{d}d")]
    return out.select(*shipments.columns, *cols)


DAY_WINDOW_ROLLING_RISK_SQL = """
WITH s AS (SELECT *, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS r, epoch_us(ship_date) AS us
           FROM shipments WHERE carrier IS NOT NULL AND ship_date IS NOT NULL)
SELECT shipment_id, carrier, ship_date, ingested_at,
       AVG(r) OVER w7 AS risk_mean_7d, COUNT(r) OVER w7 AS risk_count_7d,
       AVG(r) OVER w30 AS risk_mean_30d, COUNT(r) OVER w30 AS risk_count_30d
FROM s
WINDOW w7 AS (PARTITION BY carrier ORDER BY us RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY carrier ORDER BY us RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
"""


# ------------------------------------------------------------------ suppliers

def supplier_lags(reports: DataFrame) -> DataFrame:
    """Per supplier report: the previous report's on-time rate and the change
    in defect rate since it, reports ordered by date then load time (NULLs
    last). A supplier files one report a month, so each supplier's window is
    small; no key is hot in this table."""
    order = [F.asc_nulls_last(c) for c in ["report_date", "ingested_at", "supplier_name", "region",
                                           "on_time_rate", "defect_rate", "avg_lead_time_days"]]
    w = Window.partitionBy("supplier_id").orderBy(*order)
    keyed = F.col("supplier_id").isNotNull()
    return reports.withColumns({
        "supplier_reliability_lag1": F.when(keyed, F.lag("on_time_rate").over(w)),
        "supplier_defect_trend": F.when(keyed, F.col("defect_rate") - F.lag("defect_rate").over(w)),
    })


SUPPLIER_LAGS_SQL = """
SELECT supplier_id, report_date, ingested_at, on_time_rate, defect_rate,
       CASE WHEN supplier_id IS NOT NULL THEN LAG(on_time_rate) OVER w END AS supplier_reliability_lag1,
       CASE WHEN supplier_id IS NOT NULL THEN defect_rate - LAG(defect_rate) OVER w END AS supplier_defect_trend
FROM supplier_reports
WINDOW w AS (PARTITION BY supplier_id ORDER BY report_date NULLS LAST, ingested_at NULLS LAST)
"""


def latest_report_per_date(reports: DataFrame) -> DataFrame:
    """One report per (supplier, report date): the latest load, then the
    greatest values (NULL lowest)."""
    valued = reports.where(F.col("supplier_id").isNotNull() & F.col("report_date").isNotNull())
    best = F.max(F.struct("ingested_at", "on_time_rate", "defect_rate", "avg_lead_time_days"))
    return (valued.groupBy("supplier_id", "report_date").agg(best.alias("__b"))
            .select("supplier_id", "report_date", "__b.on_time_rate", "__b.defect_rate",
                    "__b.avg_lead_time_days"))


def _month_index(c):
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def _report_periods(reports: DataFrame) -> DataFrame:
    """Latest reports per date with ``valid_to``: the supplier's next report date, NULL for its last."""
    nxt = Window.partitionBy("supplier_id").orderBy("report_date")
    return latest_report_per_date(reports).withColumn("valid_to", F.lead("report_date").over(nxt))


def _in_period():
    return ((F.col("s.supplier_id") == F.col("r.supplier_id")) & (F.col("r.report_date") <= F.col("s.ship_date"))
            & (F.col("r.valid_to").isNull() | (F.col("s.ship_date") < F.col("r.valid_to"))))


def attach_supplier_reports(shipments: DataFrame, reports: DataFrame,
                            ship_dates: DataFrame | None = None) -> DataFrame:
    """As-of join: each shipment gets its supplier's latest report dated at or
    before the ship time (``report_date``, ``on_time_rate``, ``defect_rate``,
    ``avg_lead_time_days``), all NULL when none qualifies.

    Each report is valid from its date until the supplier's next report date.
    Validity intervals are cut at month boundaries so the join is an equi-join
    on (supplier, month) plus an interval test, and one shipment matches at
    most one interval. The hot supplier's shipments spread over one join key
    per month instead of a single key, and adaptive execution splits any key
    that is still large. No pairs beyond the one match are formed.
    """
    intervals = _report_periods(reports)
    last_ship = (ship_dates if ship_dates is not None else shipments).agg(F.max("ship_date").alias("__last_ship"))
    bounded = intervals.join(F.broadcast(last_ship), how="cross") \
        .withColumn("__end", F.coalesce(F.col("valid_to"), F.greatest("__last_ship", "report_date")))
    months = F.explode(F.sequence(_month_index(F.col("report_date")), _month_index(F.col("__end"))))
    pieces = bounded.select("supplier_id", "report_date", "valid_to", "on_time_rate", "defect_rate",
                            "avg_lead_time_days", months.alias("__month"))
    s = shipments.withColumn("__month", _month_index(F.col("ship_date"))).alias("s")
    r = pieces.alias("r")
    joined = s.join(r, _in_period() & (F.col("s.__month") == F.col("r.__month")), "left")
    return joined.select(
        *[F.col(f"s.{c}") for c in shipments.columns],
        F.col("r.report_date").alias("report_date"),
        F.col("r.on_time_rate").alias("on_time_rate"),
        F.col("r.defect_rate").alias("defect_rate"),
        F.col("r.avg_lead_time_days").alias("avg_lead_time_days"),
    )


ATTACH_SUPPLIER_REPORTS_SQL = """
WITH best AS (
    SELECT supplier_id, report_date, on_time_rate, defect_rate, avg_lead_time_days
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier_id, report_date
                    ORDER BY ingested_at DESC, on_time_rate DESC NULLS LAST, defect_rate DESC NULLS LAST,
                             avg_lead_time_days DESC NULLS LAST) AS rn
          FROM supplier_reports WHERE supplier_id IS NOT NULL AND report_date IS NOT NULL)
    WHERE rn = 1
)
SELECT s.shipment_id, s.ingested_at, s.supplier_id, s.ship_date,
       b.report_date, b.on_time_rate, b.defect_rate, b.avg_lead_time_days
FROM shipments s
ASOF LEFT JOIN best b ON s.supplier_id = b.supplier_id AND s.ship_date >= b.report_date
"""


def shipment_supplier_lags(shipments: DataFrame, reports: DataFrame, block_rows: int = BLOCK_ROWS,
                           bucket_micros: int = BUCKET_MICROS, position_col: str | None = None) -> DataFrame:
    """Attach the latest report's ``on_time_rate`` and ``defect_rate`` to each shipment, as
    ``attach_supplier_reports`` does, with the previous shipment's on-time rate and the change in
    defect rate since it, per supplier in shipment order.

    Shipments are shuffled once: the reports go to the (supplier, block) pieces in which the lags
    are taken. The supplier holding a tenth of all shipments is cut into many blocks.
    """
    keys = ["supplier_id"]
    placed, blocks = place_in_blocks(shipments, keys, "ship_date", 1, block_rows, bucket_micros,
                                     count_source=shipments.select("supplier_id", "ship_date"))
    periods = _report_periods(reports).join(F.broadcast(blocks), keys, "left") \
        .withColumn("__target", F.coalesce("__target", F.lit(0)))
    # hashing the few reports of a piece saves sorting its shipments for the join
    attached = placed.alias("s").join(periods.hint("shuffle_hash").alias("r"), _in_period() & (F.col("s.__target") == F.col("r.__target")), "left") \
        .select("s.*", "r.on_time_rate", "r.defect_rate")
    outputs = {
        "supplier_reliability_lag1": lambda w: F.lag("on_time_rate").over(w),
        "supplier_defect_trend": lambda w: F.col("defect_rate") - F.lag("defect_rate").over(w),
    }
    order = _sequence_order(shipments)
    order.insert(order.index("destination") + 1, "carrier")
    return block_frames(attached, keys, order, outputs, position_col)


# ------------------------------------------------------------------ fill and assemble

def fill_missing(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Zero-fill: NULL or NaN numbers become 0, NULL text becomes '0'; times and
    the columns in ``skip`` keep their values."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.coalesce(F.nanvl(c, F.lit(None).cast(f.dataType)), F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(f.name))
        else:
            cols.append(c)
    return df.select(cols)


FILL_MISSING_SQL = """
SELECT COALESCE(shipment_id, '0') AS shipment_id, COALESCE(origin, '0') AS origin,
       COALESCE(destination, '0') AS destination, COALESCE(carrier, '0') AS carrier,
       ship_date, expected_delivery,
       CASE WHEN weight_kg IS NULL OR isnan(weight_kg) THEN 0.0 ELSE weight_kg END AS weight_kg,
       COALESCE(status, '0') AS status,
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN 0.0 ELSE risk_score END AS risk_score,
       ingested_at, COALESCE(supplier_id, '0') AS supplier_id
FROM shipments
"""

FEATURE_TABLE_COLUMNS = [
    "shipment_id", "origin", "destination", "carrier", "ship_date", "expected_delivery", "weight_kg",
    "status", "risk_score", "ingested_at", "supplier_id", "disrupted", "ship_dayofweek", "ship_month",
    "transit_days", "rolling_7d_risk_mean", "rolling_7d_risk_std", "rolling_30d_risk_mean",
    "rolling_30d_risk_std", "on_time_rate", "defect_rate", "supplier_reliability_lag1",
    "supplier_defect_trend",
]
#: Columns never used as model inputs: label, ids, times and the label's source.
NON_FEATURE_COLUMNS = ("disrupted", "shipment_id", "ship_date", "expected_delivery", "ingested_at", "status")
TEXT_FEATURES = ("origin", "destination", "carrier", "supplier_id")


def feature_columns(feature_table: DataFrame, target_col: str = "disrupted") -> list[str]:
    """Model inputs in table order: every column but the label, ids, times and status."""
    drop = set(NON_FEATURE_COLUMNS) | {target_col}
    return [c for c in feature_table.columns if c not in drop]


#: Statuses that mean the outcome is not known yet.
OPEN_STATUS = "IN_TRANSIT"


def has_outcome(status: str = "status"):
    """True when the shipment's outcome is known: status present and not open."""
    return F.col(status).isNotNull() & (F.col(status) != F.lit(OPEN_STATUS))


#: Order of a shipment's records from newest: load time, then the other columns.
LATEST_RECORD_ORDER = ["ingested_at", "origin", "destination", "carrier", "ship_date", "expected_delivery",
                       "weight_kg", "status", "risk_score", "supplier_id"]


def build_features(shipments: DataFrame, reports: DataFrame, block_rows: int = BLOCK_ROWS,
                   bucket_micros: int = BUCKET_MICROS, outcome_flag: bool = False,
                   latest_flag: bool = False, store_between: bool = False) -> DataFrame:
    """Feature table: every shipment row with its label, calendar, rolling
    risk and supplier features, then zero-filled (times keep NULL).

    With ``outcome_flag`` a boolean ``has_outcome`` column, taken from the
    status before filling, is appended for selecting labelled rows. With
    ``latest_flag`` a boolean ``is_latest`` marks, per non-null shipment id,
    the one row that is its latest record (greatest load time, then greatest
    values; exact copies are told apart by their place in the carrier order).

    With ``store_between`` the rows with their supplier features are stored before they are shuffled
    by carrier, so that the files of only one shuffle are on disk at a time."""
    # What follows from a row alone is added last, so that less is shuffled.
    lagged = shipment_supplier_lags(shipments, reports, block_rows, bucket_micros, position_col="__supplier_pos")
    if store_between:
        lagged = store(lagged, work_dir(lagged.sparkSession, "supplier_features"))
    lagged = rolling_risk(lagged, block_rows=block_rows, bucket_micros=bucket_micros, last_tie_break="__supplier_pos",
                          position_col="__carrier_pos" if latest_flag else None, count_source=shipments)
    lagged = temporal_features(lagged).withColumn("disrupted", disrupted_flag("status").cast("int"))
    if outcome_flag:
        lagged = lagged.withColumn("has_outcome", has_outcome())
    extra = ["has_outcome"] if outcome_flag else []
    if latest_flag:
        newest = Window.partitionBy("shipment_id").orderBy(
            *[F.desc_nulls_last(c) for c in LATEST_RECORD_ORDER], F.desc_nulls_last("__carrier_pos"))
        lagged = lagged.withColumn("is_latest", F.col("shipment_id").isNotNull()
                                   & (F.row_number().over(newest) == 1))
        extra.append("is_latest")
    return fill_missing(lagged.select(*FEATURE_TABLE_COLUMNS, *extra), skip=("disrupted",))


#: Parts of the shipments that are worked on one after another at most, and rows of each at least, about.
PARTS, PART_ROWS = 8, 2_000_000


def _earlier_rows(shipments: DataFrame) -> DataFrame:
    """What the features of later shipments need of these: each carrier's last rows, and each supplier's last ship time.

    Rows kept for their carrier have no supplier and the other way round, so that none counts twice."""
    newest = Window.partitionBy("carrier").orderBy(*[F.desc_nulls_first(c) for c in _sequence_order(shipments)])
    carriers = shipments.where(F.col("carrier").isNotNull()).withColumn("__n", F.row_number().over(newest)) \
        .where(F.col("__n") < max(ROLLING_ROWS)).drop("__n")
    suppliers = shipments.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(F.max("ship_date").alias("ship_date"))
    empty = lambda df, kept: df.select(*[F.col(f.name) if f.name in kept else F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in shipments.schema.fields])
    return empty(carriers, set(shipments.columns) - {"supplier_id"}).unionByName(empty(suppliers, {"supplier_id", "ship_date"}))


def build_features_in_parts(shipments: DataFrame, reports: DataFrame, parts: int = PARTS, part_rows: int = PART_ROWS,
                            **options) -> Iterator[DataFrame]:
    """The rows of ``build_features``, one period of ship times after another.

    Store each part before asking for the next: then only the shuffle files of one part are on disk
    at a time. A part also reads the few earlier rows that its rolling and lagged values reach back to."""
    parts = min(parts, -(-shipments.count() // part_rows))
    shares = [k / parts for k in range(1, parts)]
    cuts = shipments.agg(F.percentile_approx("ship_date", shares, 1000).cast("array<string>")).first()[0] if shares else None
    starts = [F.lit(t).cast("timestamp_ntz") for t in dict.fromkeys(cuts or [])]
    before = None
    for start, end in zip([None, *starts], [*starts, None]):
        own = F.lit(True) if start is None else F.col("ship_date").isNull() | (F.col("ship_date") >= start)
        rows = shipments.where(own if end is None else own & (F.col("ship_date") < end))
        rows = rows if before is None else rows.unionByName(before)
        yield build_features(rows, reports, **options).where(own)
        if end is not None:
            before = store(_earlier_rows(rows), work_dir(rows.sparkSession, "earlier_shipments"))


_SHIPMENT_ROW_ORDER = """ship_date NULLS LAST, shipment_id NULLS LAST, ingested_at NULLS LAST,
                 origin NULLS LAST, destination NULLS LAST, expected_delivery NULLS LAST,
                 weight_kg NULLS LAST, status NULLS LAST, risk_score NULLS LAST, supplier_id NULLS LAST"""
_SUPPLIER_ROW_ORDER = _SHIPMENT_ROW_ORDER.replace("destination NULLS LAST,", "destination NULLS LAST, carrier NULLS LAST,")

BUILD_FEATURES_SQL = f"""
WITH best AS (
    SELECT supplier_id, report_date, on_time_rate, defect_rate
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier_id, report_date
                    ORDER BY ingested_at DESC, on_time_rate DESC NULLS LAST, defect_rate DESC NULLS LAST,
                             avg_lead_time_days DESC NULLS LAST) AS rn
          FROM supplier_reports WHERE supplier_id IS NOT NULL AND report_date IS NOT NULL)
    WHERE rn = 1
), base AS (
    SELECT *, CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS r FROM shipments
), rolled AS (
    SELECT *,
           CASE WHEN carrier IS NOT NULL THEN AVG(r) OVER w7 END AS m7,
           CASE WHEN carrier IS NOT NULL THEN STDDEV_SAMP(r) OVER w7 END AS s7,
           CASE WHEN carrier IS NOT NULL THEN AVG(r) OVER w30 END AS m30,
           CASE WHEN carrier IS NOT NULL THEN STDDEV_SAMP(r) OVER w30 END AS s30,
           CASE WHEN carrier IS NOT NULL THEN ROW_NUMBER() OVER o END AS cpos
    FROM base
    WINDOW o AS (PARTITION BY carrier ORDER BY {_SHIPMENT_ROW_ORDER}),
           w7 AS (o ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (o ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), attached AS (
    SELECT s.*, b.on_time_rate AS otr, b.defect_rate AS dr
    FROM rolled s ASOF LEFT JOIN best b ON s.supplier_id = b.supplier_id AND s.ship_date >= b.report_date
), lagged AS (
    SELECT *,
           CASE WHEN supplier_id IS NOT NULL THEN LAG(otr) OVER p END AS lag1,
           CASE WHEN supplier_id IS NOT NULL THEN dr - LAG(dr) OVER p END AS trend
    FROM attached
    WINDOW p AS (PARTITION BY supplier_id ORDER BY {_SUPPLIER_ROW_ORDER}, cpos NULLS LAST)
)
SELECT COALESCE(shipment_id, '0') AS shipment_id, COALESCE(origin, '0') AS origin,
       COALESCE(destination, '0') AS destination, COALESCE(carrier, '0') AS carrier,
       ship_date, expected_delivery,
       CASE WHEN weight_kg IS NULL OR isnan(weight_kg) THEN 0.0 ELSE weight_kg END AS weight_kg,
       COALESCE(status, '0') AS status, COALESCE(r, 0.0) AS risk_score,
       ingested_at, COALESCE(supplier_id, '0') AS supplier_id,
       CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END AS disrupted,
       COALESCE(CAST(isodow(ship_date) - 1 AS INTEGER), 0) AS ship_dayofweek,
       COALESCE(CAST(month(ship_date) AS INTEGER), 0) AS ship_month,
       COALESCE(CAST(floor(date_diff('microsecond', ship_date, expected_delivery) / 86400000000.0) AS INTEGER), 0)
           AS transit_days,
       COALESCE(m7, 0.0) AS rolling_7d_risk_mean, COALESCE(s7, 0.0) AS rolling_7d_risk_std,
       COALESCE(m30, 0.0) AS rolling_30d_risk_mean, COALESCE(s30, 0.0) AS rolling_30d_risk_std,
       COALESCE(CASE WHEN isnan(otr) THEN NULL ELSE otr END, 0.0) AS on_time_rate,
       COALESCE(CASE WHEN isnan(dr) THEN NULL ELSE dr END, 0.0) AS defect_rate,
       COALESCE(CASE WHEN isnan(lag1) THEN NULL ELSE lag1 END, 0.0) AS supplier_reliability_lag1,
       COALESCE(CASE WHEN isnan(trend) THEN NULL ELSE trend END, 0.0) AS supplier_defect_trend
FROM lagged
"""

BUILD_TRAINING_FEATURES_SQL = (
    "SELECT * EXCLUDE (has_outcome) FROM ("
    + BUILD_FEATURES_SQL.replace("FROM lagged", ", status IS NOT NULL AND status <> 'IN_TRANSIT' AS has_outcome\nFROM lagged", 1)
    .replace("AS supplier_defect_trend\n,", "AS supplier_defect_trend,", 1)
    + ") WHERE has_outcome"
)
