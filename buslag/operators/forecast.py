"""How late a bus will be a little later, from what buses before it went through at the same place.

Learning pings show how much lateness each route and direction gains within the horizon from
each place on.  A forecast adds the typical gain of its own place to the present deviation.
Where few runs were seen, the route's own gain and then no gain at all take over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions.time import add_seconds
from buslag.schemas import PING_KEY, RUN_KEY
from buslag.session import materialize

CELL_DEG = 0.002  # a place: about 200 metres
ROUTE = ["_route", "_direction"]
PLACE = [*ROUTE, "_cx", "_cy"]
DOUBT = 2.0  # a median over so many runs counts half


def later_deviation(pings: DataFrame, horizon_s: int = 600) -> DataFrame:
    """Pings with ``later``: time and deviation of the run's first ping at least ``horizon_s`` seconds on, or NULL.

    Each ping also asks at its time plus the horizon.  Going back in time, the last ping seen
    is the answer, so a run is sorted once and no ping is compared with every other.
    """
    moments = F.explode(F.array(F.struct(F.col("datetime").alias("at"), F.lit(False).alias("asks")),
                                F.struct(add_seconds(F.col("datetime"), F.lit(horizon_s)).alias("at"), F.lit(True).alias("asks"))))
    back = Window.partitionBy(*RUN_KEY).orderBy(F.desc("_m.at"), "_m.asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    told = F.when(~F.col("_m.asks"), F.struct("datetime", "deviation"))
    return pings.withColumn("_m", moments).withColumn("later", F.last(told, ignorenulls=True).over(back)).where("_m.asks").drop("_m")


def _median_gain(known: DataFrame, keys: list[str], name: str) -> DataFrame:
    return known.groupBy(*keys).agg(F.percentile_approx("_gain", 0.5).alias(name), F.approx_count_distinct("run_id").alias(f"{name}_n"))


def deviation_forecast(pings: DataFrame, learn_until: str, horizon_s: int = 600) -> DataFrame:
    """Forecast and actual deviation ``horizon_s`` seconds after each ping from ``learn_until`` on.

    Only pings before ``learn_until`` are learned from, and a forecast uses nothing later than
    its own ping.
    """
    cut = F.lit(learn_until).cast("timestamp_ntz")
    placed = later_deviation(pings.where("deviation IS NOT NULL"), horizon_s).withColumns({
        "_route": F.coalesce("route_short_name", F.lit("")), "_direction": F.coalesce("direction_num", F.lit(-1)),
        "_cx": F.floor(F.col("lon") / CELL_DEG), "_cy": F.floor(F.col("lat") / CELL_DEG)})
    placed = materialize(placed.select("run_id", *PING_KEY, "deviation", "later", *PLACE))
    known = placed.where(F.col("later.datetime") < cut).withColumn("_gain", F.col("later.deviation") - F.col("deviation"))
    rows = (placed.where(F.col("datetime") >= cut)
            .join(_median_gain(known, PLACE, "_here"), PLACE, "left").join(_median_gain(known, ROUTE, "_usual"), ROUTE, "left"))

    def blended(name: str, otherwise: F.Column) -> F.Column:
        n = F.coalesce(f"{name}_n", F.lit(0))
        return (n * F.coalesce(name, F.lit(0.0)) + DOUBT * otherwise) / (n + DOUBT)

    gain = blended("_here", blended("_usual", F.lit(0.0)))
    return rows.select(*PING_KEY, "deviation", (F.col("deviation") + gain).alias("forecast"), F.col("later.deviation").alias("actual"))
