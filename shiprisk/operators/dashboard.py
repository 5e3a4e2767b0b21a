"""Dashboard queries: selection, headline figures, carrier rates, risk
histogram, daily trend, route heatmap and picker values, for one selection or
for every saved selection at once.

A selection keeps rows whose carrier is in ``carriers`` and whose origin is in
``origins``, comparing text exactly. ``None`` means no filter on that column
and an empty list keeps nothing; a NULL carrier or origin matches no list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions import clean_double, disrupted_flag, ratio

#: Default high-risk threshold (strictly above counts as high risk).
RISK_THRESHOLD = 0.5
#: Number of equal-width risk bins on [0, 1].
HISTOGRAM_BINS = 50
#: Cells of [0, 1] in which a score is compared with the saved thresholds.
THRESHOLD_CELLS = 1024


# ---------------------------------------------------------------- selection

def selection_predicate(carriers: list[str] | None, origins: list[str] | None) -> Column:
    def member(col: str, values):
        if values is None:
            return F.lit(True)
        if len(values) == 0:
            return F.lit(False)
        return F.col(col).isin(list(values))
    return member("carrier", carriers) & member("origin", origins)


def filter_shipments(shipments: DataFrame, carriers=None, origins=None) -> DataFrame:
    """Rows whose carrier and origin are among the chosen values, unchanged."""
    return shipments.where(selection_predicate(carriers, origins))


FILTER_SHIPMENTS_SQL = """
SELECT * FROM shipments
WHERE carrier IN ('Northwind Freight', 'Polar Parcel') AND origin IN ('CN', 'VN', 'MX')
"""


# ---------------------------------------------------------------- one selection

def kpi_summary(shipments: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """One row: rows, mean disruption flag, mean risk (NaN as NULL) and rows
    with risk strictly above ``threshold``. Empty input gives 0, NULL, NULL, 0."""
    risk = clean_double("risk_score")
    return shipments.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.avg(disrupted_flag("status")).cast("double").alias("disruption_rate"),
        F.avg(risk).alias("avg_risk_score"),
        F.count_if(risk > F.lit(threshold)).alias("high_risk_shipments"),
    )


KPI_SUMMARY_SQL = """
SELECT COUNT(*) AS total_shipments,
       AVG(CASE WHEN status = 'DISRUPTED' THEN 1.0 ELSE 0.0 END) AS disruption_rate,
       AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk_score,
       COUNT(*) FILTER (WHERE risk_score > 0.5 AND NOT isnan(risk_score)) AS high_risk_shipments
FROM shipments
"""


def carrier_disruption_rate(shipments: DataFrame) -> DataFrame:
    """Unrounded mean of the disruption flag per non-null carrier."""
    return (shipments.where(F.col("carrier").isNotNull())
            .groupBy("carrier")
            .agg(F.avg(disrupted_flag("status")).cast("double").alias("disruption_rate")))


CARRIER_DISRUPTION_RATE_SQL = """
SELECT carrier, AVG(CASE WHEN status = 'DISRUPTED' THEN 1.0 ELSE 0.0 END) AS disruption_rate
FROM shipments WHERE carrier IS NOT NULL GROUP BY carrier
"""


def risk_bin(risk: Column, bins: int = HISTOGRAM_BINS) -> Column:
    """Bin of a score in [0, 1]: floor(score * bins), with 1.0 in the last bin."""
    return F.least(F.floor(risk * F.lit(float(bins))), F.lit(bins - 1)).cast("int")


def in_unit_range(risk: Column) -> Column:
    return risk.isNotNull() & (risk >= 0) & (risk <= 1)


def bin_spine(spark, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return spark.range(bins).select(F.col("id").cast("int").alias("bin"))


def risk_histogram(shipments: DataFrame, bins: int = HISTOGRAM_BINS,
                   threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Counts of in-range risk scores in ``bins`` equal bins on [0, 1] with the
    count above ``threshold`` per bin; empty bins are kept with zeros."""
    risk = clean_double("risk_score")
    counts = (shipments.select(risk.alias("risk"))
              .where(in_unit_range(F.col("risk")))
              .groupBy(risk_bin(F.col("risk"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("shipments"),
                   F.count_if(F.col("risk") > F.lit(threshold)).alias("above_threshold")))
    spine = bin_spine(shipments.sparkSession, bins)
    return (spine.join(counts, "bin", "left")
            .select("bin",
                    (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
                    F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
                    F.coalesce("above_threshold", F.lit(0)).cast("long").alias("above_threshold")))


RISK_HISTOGRAM_SQL = """
WITH r AS (
    SELECT risk_score AS r FROM shipments
    WHERE risk_score IS NOT NULL AND NOT isnan(risk_score) AND risk_score >= 0 AND risk_score <= 1
), c AS (
    SELECT CAST(LEAST(FLOOR(r * 50.0), 49) AS INTEGER) AS bin, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE r > 0.5) AS above
    FROM r GROUP BY 1
)
SELECT CAST(b.range AS INTEGER) AS bin, b.range / 50.0 AS bin_start, (b.range + 1) / 50.0 AS bin_end,
       COALESCE(c.n, 0) AS shipments, COALESCE(c.above, 0) AS above_threshold
FROM range(50) b LEFT JOIN c ON c.bin = b.range
"""


def date_spine(day_bounds: DataFrame, keys: list[str], lo: str = "first_day", hi: str = "last_day",
               out: str = "ship_date") -> DataFrame:
    """Every calendar date from ``lo`` to ``hi`` per key; bounded by the time span."""
    return day_bounds.select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi))).alias(out))


def daily_disruption_trend(shipments: DataFrame, carriers=None, origins=None) -> DataFrame:
    """Daily disruptions, shipments and rate of a selection with every date
    between its first and last ship day present (0, 0, NULL when empty)."""
    daily = (filter_shipments(shipments, carriers, origins)
             .where(F.col("ship_date").isNotNull())
             .groupBy(F.to_date("ship_date").alias("ship_date"))
             .agg(F.sum(disrupted_flag("status")).cast("long").alias("disruptions"),
                  F.count(F.lit(1)).alias("shipments")))
    bounds = daily.agg(F.min("ship_date").alias("first_day"), F.max("ship_date").alias("last_day")) \
        .where(F.col("first_day").isNotNull())
    spine = date_spine(bounds, [])
    return (spine.join(daily, "ship_date", "left")
            .select("ship_date",
                    F.coalesce("disruptions", F.lit(0)).cast("long").alias("disruptions"),
                    F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
                    ratio("disruptions", "shipments").alias("rate")))


DAILY_DISRUPTION_TREND_SQL = """
WITH d AS (
    SELECT CAST(ship_date AS DATE) AS ship_date,
           CAST(SUM(CASE WHEN status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS disruptions,
           COUNT(*) AS shipments
    FROM shipments
    WHERE carrier IN ('Quillway Couriers') AND origin IN ('BR') AND ship_date IS NOT NULL
    GROUP BY 1
), spine AS (
    SELECT CAST(g.generate_series AS DATE) AS ship_date
    FROM (SELECT MIN(ship_date) AS lo, MAX(ship_date) AS hi FROM d) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) g
    WHERE b.lo IS NOT NULL
)
SELECT spine.ship_date, COALESCE(d.disruptions, 0) AS disruptions, COALESCE(d.shipments, 0) AS shipments,
       CAST(d.disruptions AS DOUBLE) / NULLIF(d.shipments, 0) AS rate
FROM spine LEFT JOIN d USING (ship_date)
"""


def route_risk_heatmap(shipments: DataFrame) -> DataFrame:
    """Long form: mean risk (NaN as NULL) per non-null (origin, destination)."""
    return (shipments.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .groupBy("origin", "destination")
            .agg(F.avg(clean_double("risk_score")).alias("avg_risk")))


ROUTE_RISK_HEATMAP_SQL = """
SELECT origin, destination, AVG(CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END) AS avg_risk
FROM shipments WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
"""


def route_risk_heatmap_wide(shipments: DataFrame) -> DataFrame:
    """Matrix form: one row per origin, one column per destination, each cell
    the pair's mean risk; pairs that never occur are NULL. The pivot runs on the
    aggregated long form, so its width is the number of destinations."""
    long = route_risk_heatmap(shipments)
    return long.groupBy("origin").pivot("destination").agg(F.first("avg_risk"))


def filter_options(shipments: DataFrame) -> DataFrame:
    """Distinct non-null carriers and origins offered by the pickers."""
    stacked = shipments.select(F.expr(
        "stack(2, 'carrier', carrier, 'origin', origin) AS (dimension, value)"))
    return stacked.where(F.col("value").isNotNull()).distinct()


FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'carrier' AS dimension, carrier AS value FROM shipments WHERE carrier IS NOT NULL
UNION ALL
SELECT DISTINCT 'origin', origin FROM shipments WHERE origin IS NOT NULL
"""


# ---------------------------------------------------------------- saved selections
#
# Every saved selection is answered from one compact pre-aggregate of the
# shipments keyed by (carrier, origin, ...). The big table is scanned once and
# reduced map-side; only the compact table is joined to the selections.

def _select(compact: DataFrame, filters: DataFrame) -> DataFrame:
    """Pair each compact row with every saved selection that keeps it.

    A selection has one key per listed carrier and origin, or ``*`` where it has
    no list. A row has its own values and ``*`` as keys, so that each selection
    meets it once and the join is on equal keys. Both sides are shuffled: compact rows
    take little room in a file, but four times as many in memory would be too much to broadcast.
    """
    def listed(values: str) -> Column:
        named = F.transform(F.array_distinct(values), lambda v: F.concat(F.lit("="), v))
        return F.explode(F.when(F.col(values).isNull(), F.array(F.lit("*"))).otherwise(named))

    def own(value: str) -> Column:
        return F.explode(F.array(F.lit("*"), F.concat(F.lit("="), F.col(value))))

    f = (filters.select("*", listed("carriers").alias("carrier_key"))
         .select("*", listed("origins").alias("origin_key")).drop("carriers", "origins"))
    c = (compact.select("*", own("carrier").alias("carrier_key"))
         .select("*", own("origin").alias("origin_key")))
    return c.alias("c").join(f.alias("f").hint("merge"), ["carrier_key", "origin_key"])


def _threshold_cell(value: Column) -> Column:
    inside = F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0))
    cell = F.least(F.floor(inside * THRESHOLD_CELLS), F.lit(THRESHOLD_CELLS - 1)).cast("int")
    return F.when(value.isNotNull(), cell)


def _threshold_cells(filters: DataFrame) -> DataFrame:
    """Distinct thresholds by cell of [0, 1], with the number of those in lower cells."""
    held = (filters.select(clean_double("risk_threshold").alias("t")).where(F.col("t").isNotNull())
            .groupBy(_threshold_cell(F.col("t")).alias("cell")).agg(F.collect_set("t").alias("in_cell")))
    lower = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return (bin_spine(filters.sparkSession, THRESHOLD_CELLS).withColumnRenamed("bin", "cell").join(held, "cell", "left")
            .withColumn("in_cell", F.coalesce("in_cell", F.array().cast("array<double>")))
            .withColumn("lower", F.coalesce(F.sum(F.size("in_cell")).over(lower), F.lit(0))))


def _count_below(rows: DataFrame, value: str, cells: DataFrame, name: str) -> DataFrame:
    """Add the number of distinct thresholds below ``value``.

    A score is above a threshold exactly when more thresholds lie below the score
    than below the threshold, so one small integer per row answers every
    selection's high-risk test.
    """
    return (rows.withColumn("cell", _threshold_cell(F.col(value))).join(cells, "cell", "left")
            .withColumn(name, F.col("lower") + F.size(F.filter("in_cell", lambda t: t < F.col(value))))
            .drop("cell", "lower", "in_cell"))


def batch_kpis(shipments: DataFrame, filters: DataFrame) -> DataFrame:
    cells = _threshold_cells(filters)
    ranked = _count_below(filters.withColumn("t", clean_double("risk_threshold")), "t", cells, "t_idx")
    rows = shipments.select("carrier", "origin", clean_double("risk_score").alias("risk"),
                            disrupted_flag("status").alias("d"))
    compact = (_count_below(rows, "risk", cells, "above")
               .groupBy("carrier", "origin", "above")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("dis"),
                    F.sum("risk").alias("risk_sum"), F.count("risk").alias("risk_n")))
    per = (_select(compact, ranked)
           .groupBy("f.filter_id")
           .agg(F.sum("n").alias("n"), F.sum("dis").alias("dis"),
                F.sum("risk_sum").alias("risk_sum"), F.sum("risk_n").alias("risk_n"),
                F.sum(F.when(F.col("above") > F.col("t_idx"), F.col("n")).otherwise(0)).alias("high")))
    return (ranked.select("filter_id").join(per, "filter_id", "left")
            .select("filter_id",
                    F.coalesce("n", F.lit(0)).cast("long").alias("total_shipments"),
                    ratio("dis", "n").alias("disruption_rate"),
                    ratio("risk_sum", "risk_n").alias("avg_risk_score"),
                    F.coalesce("high", F.lit(0)).cast("long").alias("high_risk_shipments")))


_BATCH_SELECT = """
    FROM dashboard_filters f JOIN shipments s
      ON (f.carriers IS NULL OR COALESCE(list_contains(f.carriers, s.carrier), false))
     AND (f.origins IS NULL OR COALESCE(list_contains(f.origins, s.origin), false))
"""

BATCH_KPIS_SQL = """
WITH per AS (
    SELECT f.filter_id, COUNT(*) AS n,
           AVG(CASE WHEN s.status = 'DISRUPTED' THEN 1.0 ELSE 0.0 END) AS rate,
           AVG(CASE WHEN isnan(s.risk_score) THEN NULL ELSE s.risk_score END) AS risk,
           COUNT(*) FILTER (WHERE s.risk_score > f.risk_threshold AND NOT isnan(s.risk_score)) AS high
""" + _BATCH_SELECT + """
    GROUP BY f.filter_id
)
SELECT f.filter_id, COALESCE(per.n, 0) AS total_shipments, per.rate AS disruption_rate,
       per.risk AS avg_risk_score, COALESCE(per.high, 0) AS high_risk_shipments
FROM dashboard_filters f LEFT JOIN per USING (filter_id)
"""


def batch_carrier_rates(shipments: DataFrame, filters: DataFrame) -> DataFrame:
    compact = (shipments.where(F.col("carrier").isNotNull())
               .groupBy("carrier", "origin")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(disrupted_flag("status")).alias("dis")))
    return (_select(compact, filters)
            .groupBy("f.filter_id", "c.carrier")
            .agg(ratio(F.sum("dis"), F.sum("n")).alias("disruption_rate")))


BATCH_CARRIER_RATES_SQL = """
SELECT f.filter_id, s.carrier, AVG(CASE WHEN s.status = 'DISRUPTED' THEN 1.0 ELSE 0.0 END) AS disruption_rate
""" + _BATCH_SELECT + """
WHERE s.carrier IS NOT NULL
GROUP BY f.filter_id, s.carrier
"""


def batch_histograms(shipments: DataFrame, filters: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    cells = _threshold_cells(filters)
    ranked = _count_below(filters.withColumn("t", clean_double("risk_threshold")), "t", cells, "t_idx")
    rows = (shipments.select("carrier", "origin", clean_double("risk_score").alias("risk"))
            .where(in_unit_range(F.col("risk"))))
    compact = (_count_below(rows, "risk", cells, "above")
               .groupBy("carrier", "origin", risk_bin(F.col("risk"), bins).alias("bin"), "above")
               .agg(F.count(F.lit(1)).alias("n")))
    per = (_select(compact, ranked)
           .groupBy("f.filter_id", "c.bin")
           .agg(F.sum("n").alias("n"),
                F.sum(F.when(F.col("above") > F.col("t_idx"), F.col("n")).otherwise(0)).alias("above_n")))
    spine = ranked.select("filter_id", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (spine.join(per, ["filter_id", "bin"], "left")
            .select("filter_id", "bin",
                    F.coalesce("n", F.lit(0)).cast("long").alias("shipments"),
                    F.coalesce("above_n", F.lit(0)).cast("long").alias("above_threshold")))


BATCH_HISTOGRAMS_SQL = """
WITH per AS (
    SELECT f.filter_id, CAST(LEAST(FLOOR(s.risk_score * 50.0), 49) AS INTEGER) AS bin, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE s.risk_score > f.risk_threshold) AS above
""" + _BATCH_SELECT + """
    WHERE s.risk_score IS NOT NULL AND NOT isnan(s.risk_score) AND s.risk_score BETWEEN 0 AND 1
    GROUP BY 1, 2
)
SELECT f.filter_id, CAST(b.range AS INTEGER) AS bin, COALESCE(per.n, 0) AS shipments,
       COALESCE(per.above, 0) AS above_threshold
FROM dashboard_filters f CROSS JOIN range(50) b
LEFT JOIN per ON per.filter_id = f.filter_id AND per.bin = b.range
"""


def batch_trends(shipments: DataFrame, filters: DataFrame) -> DataFrame:
    compact = (shipments.where(F.col("ship_date").isNotNull())
               .groupBy("carrier", "origin", F.to_date("ship_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(disrupted_flag("status")).alias("dis")))
    daily = (_select(compact, filters)
             .groupBy("f.filter_id", F.col("c.day").alias("ship_date"))
             .agg(F.sum("n").alias("n"), F.sum("dis").alias("dis")))
    bounds = daily.groupBy("filter_id").agg(F.min("ship_date").alias("first_day"),
                                            F.max("ship_date").alias("last_day"))
    spine = date_spine(bounds, ["filter_id"])
    return (spine.join(daily, ["filter_id", "ship_date"], "left")
            .select("filter_id", "ship_date",
                    F.coalesce("dis", F.lit(0)).cast("long").alias("disruptions"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("shipments"),
                    ratio("dis", "n").alias("rate")))


BATCH_TRENDS_SQL = """
WITH d AS (
    SELECT f.filter_id, CAST(s.ship_date AS DATE) AS ship_date, COUNT(*) AS n,
           CAST(SUM(CASE WHEN s.status = 'DISRUPTED' THEN 1 ELSE 0 END) AS BIGINT) AS dis
""" + _BATCH_SELECT + """
    WHERE s.ship_date IS NOT NULL
    GROUP BY 1, 2
), spine AS (
    SELECT b.filter_id, CAST(g.generate_series AS DATE) AS ship_date
    FROM (SELECT filter_id, MIN(ship_date) AS lo, MAX(ship_date) AS hi FROM d GROUP BY 1) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) g
)
SELECT spine.filter_id, spine.ship_date, COALESCE(d.dis, 0) AS disruptions, COALESCE(d.n, 0) AS shipments,
       CAST(d.dis AS DOUBLE) / NULLIF(d.n, 0) AS rate
FROM spine LEFT JOIN d USING (filter_id, ship_date)
"""


def batch_heatmaps(shipments: DataFrame, filters: DataFrame) -> DataFrame:
    risk = clean_double("risk_score")
    compact = (shipments.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
               .groupBy("carrier", "origin", "destination")
               .agg(F.sum(risk).alias("risk_sum"), F.count(risk).alias("risk_n")))
    return (_select(compact, filters)
            .groupBy("f.filter_id", "c.origin", "c.destination")
            .agg(ratio(F.sum("risk_sum"), F.sum("risk_n")).alias("avg_risk")))


BATCH_HEATMAPS_SQL = """
SELECT f.filter_id, s.origin, s.destination,
       AVG(CASE WHEN isnan(s.risk_score) THEN NULL ELSE s.risk_score END) AS avg_risk
""" + _BATCH_SELECT + """
WHERE s.origin IS NOT NULL AND s.destination IS NOT NULL
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- whole page

KPIS = ("total_shipments", "disruption_rate", "avg_risk_score", "high_risk_shipments")


def session_base(shipments: DataFrame, filters: DataFrame) -> DataFrame:
    """Everything the page needs of the shipments, from one pass over them.

    Counts and risk sums per carrier and origin at four levels of detail: by the number of
    saved thresholds a score is above, by risk bin, by ship day and by destination.
    """
    rows = shipments.select("carrier", "origin", "destination", F.to_date("ship_date").cast("string").alias("day"),
                            clean_double("risk_score").alias("risk"), disrupted_flag("status").alias("d"))
    rows = _count_below(rows, "risk", _threshold_cells(filters), "above")
    in_range, level = in_unit_range(F.col("risk")), lambda panel, x: F.struct(F.lit(panel).alias("panel"), x.alias("x"))
    levels = F.array(
        level("kpi", F.coalesce(F.col("above"), F.lit(-1)).cast("string")),
        level("histogram", F.when(in_range, risk_bin(F.col("risk"))).cast("string")),
        level("trend", F.col("day")),
        level("heatmap", F.when(F.col("origin").isNotNull(), F.col("destination"))))
    return (rows.select("*", F.explode(F.filter(levels, lambda v: v["x"].isNotNull())).alias("level"))
            .groupBy("carrier", "origin", F.col("level.panel").alias("panel"), F.col("level.x").alias("x"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("dis"), F.sum("risk").alias("risk_sum"),
                 F.count("risk").alias("risk_n")))


def session_panels(base: DataFrame, filters: DataFrame) -> DataFrame:
    """(filter_id, panel, x, y, value): every figure on the page of every saved selection.

    ``base`` is a stored ``session_base``. A selection that keeps nothing still has its
    headline figures and all histogram bins; days without shipments have a NULL rate.
    """
    ranked = _count_below(filters.withColumn("t", clean_double("risk_threshold")), "t", _threshold_cells(filters), "t_idx")
    place = lambda panel, x, y: F.struct(F.lit(panel).alias("panel"), x.alias("x"), y.alias("y"))
    none = F.lit("")
    places = (F.when(F.col("panel") == "kpi", F.array(place("kpi", none, none), place("carrier", F.col("c.carrier"), none)))
              .when(F.col("panel") == "heatmap", F.array(place("heatmap", F.col("c.origin"), F.col("x"))))
              .otherwise(F.array(F.struct("panel", "x", none.alias("y")))))
    high = F.when((F.col("panel") == "kpi") & (F.col("x").cast("int") > F.col("t_idx")), F.col("n")).otherwise(0)
    per = (_select(base, ranked).select("f.filter_id", "n", "dis", "risk_sum", "risk_n", high.alias("high"),
                                        F.explode(places).alias("at"))
           .where(F.col("at.x").isNotNull()).groupBy("filter_id", "at.panel", "at.x", "at.y")
           .agg(*[F.sum(c).alias(c) for c in ("n", "dis", "risk_sum", "risk_n", "high")]))
    of = lambda panel: per.where(F.col("panel") == panel).drop("panel", "y")
    figure = lambda panel, rows, value: rows.select("filter_id", F.lit(panel).alias("panel"), "x", none.alias("y"),
                                                    value.cast("double").alias("value"))
    figures = [F.coalesce("n", F.lit(0)).cast("double"), ratio("dis", "n"), ratio("risk_sum", "risk_n"),
               F.coalesce("high", F.lit(0)).cast("double")]
    kpis = filters.select("filter_id").join(of("kpi").drop("x"), "filter_id", "left").select("filter_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("x"), value.alias("v")) for name, value in zip(KPIS, figures)])).alias("kpi"))
    bins = filters.select("filter_id", F.explode(
        F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1)).cast("array<string>")).alias("x"))
    days = of("trend").groupBy("filter_id").agg(F.min(F.to_date("x")).alias("first_day"), F.max(F.to_date("x")).alias("last_day"))
    days = date_spine(days, ["filter_id"], out="x").withColumn("x", F.col("x").cast("string"))
    heat = per.where("panel = 'heatmap'").select("filter_id", "panel", "x", "y", ratio("risk_sum", "risk_n").alias("value"))
    return (figure("kpi", kpis.select("filter_id", "kpi.x", "kpi.v"), F.col("v"))
            .unionByName(figure("carrier", of("carrier"), ratio("dis", "n")))
            .unionByName(figure("histogram", bins.join(of("histogram"), ["filter_id", "x"], "left"), F.coalesce("n", F.lit(0))))
            .unionByName(figure("trend", days.join(of("trend"), ["filter_id", "x"], "left"), ratio("dis", "n")))
            .unionByName(heat))


SESSION_SQL = f"""
WITH k AS ({BATCH_KPIS_SQL})
SELECT filter_id, 'kpi' AS panel, 'total_shipments' AS x, '' AS y, CAST(total_shipments AS DOUBLE) AS value FROM k
UNION ALL SELECT filter_id, 'kpi', 'disruption_rate', '', disruption_rate FROM k
UNION ALL SELECT filter_id, 'kpi', 'avg_risk_score', '', avg_risk_score FROM k
UNION ALL SELECT filter_id, 'kpi', 'high_risk_shipments', '', high_risk_shipments FROM k
UNION ALL SELECT filter_id, 'carrier', carrier, '', disruption_rate FROM ({BATCH_CARRIER_RATES_SQL})
UNION ALL SELECT filter_id, 'histogram', CAST(bin AS VARCHAR), '', shipments FROM ({BATCH_HISTOGRAMS_SQL})
UNION ALL SELECT filter_id, 'trend', CAST(ship_date AS VARCHAR), '', rate FROM ({BATCH_TRENDS_SQL})
UNION ALL SELECT filter_id, 'heatmap', origin, destination, avg_risk FROM ({BATCH_HEATMAPS_SQL})
"""
