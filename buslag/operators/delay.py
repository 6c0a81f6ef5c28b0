"""Delay analysis over matched pings: where buses gain schedule deviation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions.time import seconds_between
from buslag.operators.network import span_line
from buslag.schemas import RUN_KEY, SPAN

DEFAULT_SLICE = ("2026-03-04 17:00:00", "2026-03-04 19:00:00")
PEAK_PERIODS = (("am", "06:30:00", "10:00:00"), ("pm", "15:30:00", "19:30:00"))


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def time_slice(df: DataFrame, start=None, end=None, col: str = "datetime") -> DataFrame:
    """Rows with ``col`` in [start, end], both ends inclusive; None leaves a side open."""
    if start is not None:
        df = df.where(F.col(col) >= _ts(start))
    if end is not None:
        df = df.where(F.col(col) <= _ts(end))
    return df


def key_slice(df: DataFrame, not_null: tuple[str, ...] = (), **equals) -> DataFrame:
    """Rows whose columns equal the given values (a list or tuple means any of them),
    optionally also dropping rows with NULL in ``not_null`` columns."""
    for col, value in equals.items():
        df = df.where(F.col(col).isin(list(value)) if isinstance(value, (list, tuple, set))
                      else F.col(col) == value)
    for col in not_null:
        df = df.where(F.col(col).isNotNull())
    return df


def way_deviation_change(matched: DataFrame, start=DEFAULT_SLICE[0], end=DEFAULT_SLICE[1]) -> DataFrame:
    """Deviation gained by each run across each road span it drove in the slice.

    Each (run, span) keeps its first and last row by (datetime, edge_seq_num).  A
    span's change runs from its first row to the next kept row of the same run and
    way, which for a one-row span is the next span's first row.  The first and last
    rows come from one hash aggregation; only the kept rows are ordered per (run, way).
    """
    rows = time_slice(matched.where(F.col("way_id").isNotNull()), start, end)
    row = F.struct("datetime", "edge_seq_num", "deviation", "shape_id")
    ends = (rows.groupBy(*RUN_KEY, *SPAN)
            .agg(F.min(row).alias("_f"), F.max(row).alias("_l"), F.count(F.lit(1)).alias("_n")))
    kept = ends.select(*RUN_KEY, *SPAN, F.inline(
        F.when(F.col("_n") > 1, F.array(F.struct(F.lit(True).alias("_first"), F.col("_f").alias("r")),
                                        F.struct(F.lit(False).alias("_first"), F.col("_l").alias("r"))))
        .otherwise(F.array(F.struct(F.lit(True).alias("_first"), F.col("_f").alias("r"))))))
    w = Window.partitionBy(*RUN_KEY, "way_id").orderBy(F.col("r.datetime"), F.col("r.edge_seq_num"))
    chg = (kept.withColumn("end_deviation", F.lead(F.col("r.deviation")).over(w))
           .where("_first"))
    return chg.select(*RUN_KEY, *SPAN, F.col("r.shape_id").alias("shape_id"),
                      F.col("r.edge_seq_num").alias("edge_seq_num"),
                      F.col("r.deviation").alias("start_deviation"), "end_deviation",
                      (F.col("end_deviation") - F.col("r.deviation")).alias("deviation_change"))


def _mean_gain(df: DataFrame, keys: list[str], min_count: int, count_name: str = "n_runs") -> DataFrame:
    """Per key: count and mean of non-NULL deviation_change, kept when the count
    exceeds ``min_count`` and the unrounded mean is positive; the mean is rounded to
    two decimals, halves away from zero."""
    g = (df.where(F.col("deviation_change").isNotNull())
         .groupBy(*keys)
         .agg(F.count(F.lit(1)).alias(count_name), F.avg("deviation_change").alias("_mean")))
    return (g.where((F.col(count_name) > min_count) & (F.col("_mean") > 0))
            .withColumn("avg_deviation_change", F.round(F.col("_mean").cast("decimal(38,18)"), 2).cast("double")))


def span_gains(changes: DataFrame) -> DataFrame:
    """Spans with more than one change and a positive mean change."""
    spans = changes.where(F.col("start_point_num").isNotNull() & F.col("end_point_num").isNotNull())
    return _mean_gain(spans, SPAN, 1)


def way_hotspots(changes: DataFrame, roads: DataFrame) -> DataFrame:
    """Road spans ranked by mean deviation gained, worst first, with their line."""
    g = span_gains(changes)
    return (span_line(roads, g)
            .orderBy(F.col("_mean").desc(), *SPAN)
            .select(*SPAN, "avg_deviation_change", "n_runs", "the_geom"))


def peak_way_hotspots(matched: DataFrame, roads: DataFrame, day: str = "2026-03-04",
                      periods=PEAK_PERIODS) -> DataFrame:
    """The span ranking computed separately for each rush period of one day."""
    parts = []
    for name, t0, t1 in periods:
        changes = way_deviation_change(time_slice(matched, f"{day} {t0}", f"{day} {t1}"), None, None)
        parts.append(span_line(roads, span_gains(changes)).select(
            F.lit(name).alias("period"), *SPAN, "avg_deviation_change", "n_runs", "the_geom"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_way_hotspots(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Per route, the spans where its buses gain the most delay."""
    spans = (changes.where(F.col("start_point_num").isNotNull() & F.col("end_point_num").isNotNull())
             .join(trips.select("scheduled_trip_id", "route_id"), "scheduled_trip_id"))
    return (_mean_gain(spans, ["route_id", *SPAN], 1)
            .select("route_id", *SPAN, "avg_deviation_change", "n_runs"))


def span_delay_quantiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of deviation gained per span."""
    g = (changes.where(F.col("deviation_change").isNotNull() & F.col("start_point_num").isNotNull()
                       & F.col("end_point_num").isNotNull())
         .groupBy(*SPAN)
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("deviation_change", [0.5, 0.9], accuracy).alias("_q")))
    return g.select(*SPAN, "n", F.col("_q")[0].alias("p50_est"), F.col("_q")[1].alias("p90_est"))


def edge_deviation_change(matched: DataFrame) -> DataFrame:
    """Deviation gained by each run within each matched edge (NULL for one row)."""
    g = (matched.where(F.col("way_id").isNotNull())
         .groupBy(*RUN_KEY, "shape_id", "edge_seq_num")
         .agg(F.min_by(F.struct("deviation", "way_id"), "datetime").alias("_f"),
              F.max_by("deviation", "datetime").alias("_last"),
              F.count(F.lit(1)).alias("_n")))
    end = F.when(F.col("_n") > 1, F.col("_last"))
    return g.select(*RUN_KEY, "shape_id", "edge_seq_num", F.col("_f.way_id").alias("way_id"),
                    F.col("_f.deviation").alias("start_deviation"), end.alias("end_deviation"),
                    (end - F.col("_f.deviation")).alias("deviation_change"))


def edge_hotspots(changes: DataFrame, edges: DataFrame, min_runs: int = 10) -> DataFrame:
    """Edges of each shape ranked by mean deviation gained, for edges many runs drove."""
    g = _mean_gain(changes, ["shape_id", "edge_seq_num"], min_runs)
    e = edges.select("shape_id", "edge_seq_num", "names", "the_geom")
    return (g.join(e, ["shape_id", "edge_seq_num"], "left")
            .orderBy(F.col("_mean").desc(), "shape_id", "edge_seq_num")
            .select("shape_id", "edge_seq_num", "avg_deviation_change", "n_runs", "names", "the_geom"))


def cumulative_delay(changes: DataFrame) -> DataFrame:
    """Running mean delay gained along each shape, edge by edge."""
    g = (changes.where(F.col("deviation_change").isNotNull())
         .groupBy("shape_id", "edge_seq_num")
         .agg(F.count(F.lit(1)).alias("n_runs"), F.avg("deviation_change").alias("mean_change")))
    w = Window.partitionBy("shape_id").orderBy("edge_seq_num").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    return g.withColumn("cum_delay", F.sum("mean_change").over(w))


def way_deviation_daily(matched: DataFrame, edges: DataFrame) -> DataFrame:
    """Per scheduled trip, day and way: deviation at entry and exit and the lines driven.

    Several runs of one trip on one day merge.  Rows are grouped with the numbers of their
    edges only; each distinct edge then gets its line once, in the same partitioning.
    """
    keys = ["scheduled_trip_id", "trip_date", "way_id"]
    at, edge = F.struct("datetime", "edge_seq_num", "deviation"), F.struct("edge_seq_num", "shape_id")
    driven = (matched.where(F.col("way_id").isNotNull()).withColumn("trip_date", F.to_date("datetime")).groupBy(*keys)
              .agg(F.min(at).alias("_f"), F.max(at).alias("_l"), F.collect_set(edge).alias("_edges")))
    lines = edges.select("shape_id", "edge_seq_num", F.col("the_geom").alias("_line"))
    each = driven.select(*keys, "_f", "_l", F.inline("_edges")).join(lines, ["shape_id", "edge_seq_num"], "left")
    g = each.groupBy(*keys).agg(F.any_value("_f").alias("_f"), F.any_value("_l").alias("_l"),
                                F.array_sort(F.collect_list(F.struct("edge_seq_num", "shape_id", "_line"))).alias("_lines"))
    return g.select(*keys, F.col("_f.deviation").alias("way_start_deviation"),
                    F.col("_l.deviation").alias("way_end_deviation"),
                    (F.col("_l.deviation") - F.col("_f.deviation")).alias("deviation_change"),
                    F.transform("_lines", lambda x: x["_line"]).alias("way_geom"))


def headways(matched: DataFrame) -> DataFrame:
    """Seconds between successive runs of a route entering the same span.

    A busy span on a busy route collects every run of the day, so the ordering is
    split by entry date: each (span, date) group is ordered on its own, and the
    first entry of a date takes the last entry of the span's previous date from a
    small per-date summary.
    """
    rows = matched.where(F.col("route_id").isNotNull() & F.col("way_id").isNotNull()
                         & F.col("start_point_num").isNotNull() & F.col("end_point_num").isNotNull())
    key = ["route_id", *SPAN]
    entries = (rows.groupBy(*key, *RUN_KEY).agg(F.min("datetime").alias("entered_at"))
               .withColumn("_day", F.to_date("entered_at")))
    order = [F.col("entered_at"), F.col("scheduled_trip_id"), F.col("vehicle_id")]
    w = Window.partitionBy(*key, "_day").orderBy(*order)
    local = entries.withColumn("_prev", F.lag("entered_at").over(w))
    last_of_day = (entries.groupBy(*key, "_day").agg(F.max("entered_at").alias("_last"))
                   .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*key).orderBy("_day")))
                   .select(*key, "_day", "_carry"))
    out = local.join(last_of_day, [*key, "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return out.select(*key, *RUN_KEY, "entered_at", seconds_between(prev, F.col("entered_at")).alias("headway_s"))


def bus_bunching(heads: DataFrame, threshold_s: float = 120.0) -> DataFrame:
    """Per route and span, entries closer than ``threshold_s`` to the previous bus."""
    return (heads.groupBy("route_id", *SPAN)
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.count_if(F.col("headway_s") < threshold_s).alias("n_bunched"),
                 F.min("headway_s").alias("min_headway_s")))


def street_delay_ranking(changes: DataFrame, edges: DataFrame, k: int = 25, min_changes: int = 10) -> DataFrame:
    """Streets ranked by mean deviation gained on their edges; the top ``k``."""
    named = (changes.where(F.col("deviation_change").isNotNull())
             .join(edges.select("shape_id", "edge_seq_num", "names"), ["shape_id", "edge_seq_num"])
             .where(F.col("names").isNotNull()))
    g = _mean_gain(named, ["names"], min_changes, count_name="n_changes")
    return (g.orderBy(F.col("_mean").desc(), "names").limit(k)
            .select("names", "n_changes", "avg_deviation_change"))


def street_ranking(edges: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` street names with the most matched edge rows, served in ascending order."""
    top = (edges.where(F.col("names").isNotNull()).groupBy("names").agg(F.count(F.lit(1)).alias("value"))
           .orderBy(F.col("value").desc(), "names").limit(k))
    return top.orderBy("value", "names")


def ping_segments(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Spread each matched row over the road segments of its span, both ends included.

    The span's point range is exploded into point numbers, which turns the range
    join into an equi-join on (way_id, point_num); any part of the way matches.
    """
    rows = matched.where(F.col("way_id").isNotNull() & F.col("start_point_num").isNotNull()
                         & F.col("end_point_num").isNotNull())
    lo = F.least("start_point_num", "end_point_num")
    hi = F.greatest("start_point_num", "end_point_num")
    spread = rows.select(*RUN_KEY, "datetime", "edge_seq_num", "way_id", "deviation",
                         F.explode(F.sequence(lo, hi)).alias("point_num"))
    return (spread.join(segments, ["way_id", "point_num"])
            .select(*RUN_KEY, "datetime", "edge_seq_num", "way_id", "line_num", "point_num", "deviation",
                    "the_geom"))
