"""Changes between buses: connections that riders miss, and how far they get in a given time.

Both work on calls, one bus at one stop at one moment, with times in seconds after the service
day's midnight, and on pairs of stops within walking distance.  Riders walk a metre a second.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions import geo
from buslag.functions.time import seconds_between
from buslag.schemas import RUN_KEY
from buslag.session import materialize, release_finished

CONNECTION_WALK_M = 100.0
LONGEST_CHANGE_S = 1800
REACH_WALK_M = 300.0
REACH_SLICE = (8 * 3600, 8 * 3600 + 1800)
# Metres in a degree: the least of latitude, and of longitude up to 75 degrees north or south.
_LEAST_DEGREE_M = (110_500.0, 111_300.0 * math.cos(math.radians(75)))


def nearby_stops(stops: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of different stops of one system within ``radius_m``, with their distance ``walk_s``.

    Each stop is copied into the grid cells around its own, so only stops of one cell are compared.
    """
    height, width = (radius_m / m for m in _LEAST_DEGREE_M)
    at = (stops.where("stop_lon IS NOT NULL AND stop_lat IS NOT NULL")
          .select("transit_system", "stop_id", geo.point(F.col("stop_lon"), F.col("stop_lat")).alias("p"))
          .withColumn("cx", F.floor(F.col("p.lon") / width)).withColumn("cy", F.floor(F.col("p.lat") / height)))
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))
    others = (at.withColumn("cx", around("cx")).withColumn("cy", around("cy"))
              .select("transit_system", "cx", "cy", F.col("stop_id").alias("to_stop_id"), F.col("p").alias("to_p")))
    return (at.join(others, ["transit_system", "cx", "cy"]).where("stop_id <> to_stop_id")
            .select("transit_system", "stop_id", "to_stop_id", geo.pair_distance_m(F.col("p"), F.col("to_p")).alias("walk_s"))
            .where(F.col("walk_s") <= radius_m))


def due_calls(calls: DataFrame, due: DataFrame) -> DataFrame:
    """Planned calls with a time, one per due trip and stop number."""
    timed = calls.where("arrival_time_seconds IS NOT NULL AND stop_sequence IS NOT NULL").join(due, "scheduled_trip_id", "left_semi")
    return (timed.groupBy("transit_system", "scheduled_trip_id", "stop_sequence")
            .agg(F.min(F.struct("arrival_time_seconds", "stop_id")).alias("_call"))
            .select("transit_system", "scheduled_trip_id", "stop_sequence", "_call.stop_id", F.col("_call.arrival_time_seconds").cast("double").alias("at")))


def actual_calls(arrivals: DataFrame, day: date) -> DataFrame:
    """Calls that buses made, with their run."""
    midnight = F.lit(day.isoformat()).cast("timestamp_ntz")
    return arrivals.where("arrived_at IS NOT NULL").select(
        "transit_system", *RUN_KEY, "stop_sequence", "stop_id", seconds_between(midnight, F.col("arrived_at")).alias("at"))


def missed_connections(planned: DataFrame, actual: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Timetabled changes between two routes, how many are known to have run and how many riders missed.

    A call's connection is the first call of another route's direction, there or at a stop
    nearby, that leaves time to walk.  Calls are sorted together with the moments from which
    riders wait for them, latest first, so one running window finds each rider's next bus.
    """
    came = actual.groupBy("scheduled_trip_id", "stop_sequence", "stop_id").agg(F.min("at").alias("came"))
    lines = trips.select("scheduled_trip_id", "route_id", "direction_id")
    calls = planned.join(lines, "scheduled_trip_id").join(came, ["scheduled_trip_id", "stop_sequence", "stop_id"], "left")

    line = ["transit_system", "to_stop_id", "to_route_id", "to_direction_id"]
    bus = calls.select("transit_system", F.col("stop_id").alias("to_stop_id"), F.col("route_id").alias("to_route_id"),
                       F.col("direction_id").alias("to_direction_id"), F.col("at").alias("moment"), "scheduled_trip_id", "stop_sequence",
                       F.struct("at", "came").alias("bus"))
    places = calls.select("transit_system", "stop_id").distinct()
    ways = nearby_stops(stops, CONNECTION_WALK_M).unionByName(
        places.select("*", F.col("stop_id").alias("to_stop_id"), F.lit(0.0).alias("walk_s")))
    changes = ways.join(bus.select(*line).distinct(), ["transit_system", "to_stop_id"])
    rider = (calls.join(changes, ["transit_system", "stop_id"]).where("route_id <> to_route_id")
             .select(*line, (F.col("at") + F.col("walk_s")).alias("moment"),
                     F.struct("route_id", "direction_id", "stop_id", "at", "came", "walk_s").alias("rider")))

    waiting = F.col("rider").isNotNull()
    latest_first = Window.partitionBy(*line).orderBy(F.desc("moment"), waiting, F.desc("scheduled_trip_id"), F.desc("stop_sequence"))
    met = (bus.unionByName(rider, allowMissingColumns=True)
           .withColumn("bus", F.last("bus", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .where(waiting & (F.col("bus.at") - F.col("rider.at") <= LONGEST_CHANGE_S)))
    gap = F.col("bus.came") - F.col("rider.came")
    return met.groupBy("transit_system", F.col("rider.route_id").alias("from_route_id"), F.col("rider.direction_id").alias("from_direction_id"),
                       F.col("rider.stop_id").alias("from_stop_id"), "to_route_id", "to_direction_id", "to_stop_id").agg(
        F.count("*").alias("n_planned"), F.count(gap).alias("n_known"), F.count_if(gap < F.col("rider.walk_s")).alias("n_missed"))


def _rides(calls: DataFrame) -> DataFrame:
    """Each bus's calls, once per ``ride``: calls in a row at which time does not go back.

    Whoever boards earlier on a ride can leave everywhere that riders who board it later can.
    """
    bus = ["kind", "transit_system", *RUN_KEY]
    order = Window.partitionBy(*bus).orderBy("stop_sequence", "at")
    timed = calls.withColumn("_back", (F.col("at") < F.lag("at").over(order)).cast("int"))
    parts = timed.withColumn("_part", F.coalesce(F.sum("_back").over(order), F.lit(0)))
    runs = parts.groupBy(*bus).agg(F.collect_list(F.struct("stop_sequence", "place", "at", "_part")).alias("calls")).where(F.size("calls") > 1)
    rides = runs.select("calls", F.explode(F.array_distinct("calls._part")).alias("_part"))
    return rides.select(F.monotonically_increasing_id().alias("ride"), "_part", "calls")


def stops_reached(calls: DataFrame, origins: DataFrame, walks: DataFrame, start_s: float, end_s: float) -> DataFrame:
    """Every stop that riders from each origin reach by ``end_s``, with the earliest moment ``at``.

    ``calls`` hold several timetables told apart by ``kind``.  Riders set out at ``start_s``, ride
    any number of buses and may walk once after each.  Each pass extends the journeys that the
    last one improved by one ride and one walk, until none improves; half an hour allows few.
    Stops of each timetable and rides go by numbers, and a ride's calls are looked up only once it is
    known where riders board it, so the passes shuffle nothing but numbers.
    """
    stop = ["kind", "transit_system", "stop_id"]
    calls = materialize(calls.where(F.col("at").between(start_s, end_s)).select(*stop, *RUN_KEY, "stop_sequence", "at"))
    release_finished(calls.sparkSession)
    kinds = origins.select("kind").distinct()
    ends = walks.select("transit_system", F.col("to_stop_id").alias("stop_id")).distinct().join(F.broadcast(kinds))
    places = materialize(calls.select(*stop).unionByName(origins.select(*stop)).unionByName(ends.select(*stop)).distinct()
                         .withColumn("place", F.monotonically_increasing_id()))
    rides = materialize(_rides(calls.join(places, stop)))
    boardings = materialize(rides.select("ride", "_part", F.inline("calls").alias("stop_sequence", "place", "at", "_of"))
                            .where("_part = _of").select("place", "at", "ride", "stop_sequence"))
    to = places.select("kind", "transit_system", F.col("stop_id").alias("to_stop_id"), F.col("place").alias("to_place"))
    paths = materialize(places.join(walks, ["transit_system", "stop_id"]).join(to, ["kind", "transit_system", "to_stop_id"])
                        .select("place", "to_place", "walk_s"))

    fresh = origins.join(places, stop).select(F.col("place").alias("origin"), "place", F.lit(True).alias("on_foot"), F.lit(float(start_s)).alias("at"))
    best = fresh = materialize(fresh)
    while not fresh.isEmpty():
        ready = fresh.groupBy("origin", "place").agg(F.min("at").alias("ready"))
        boarded = (ready.join(boardings, "place").where("at >= ready").groupBy("origin", "ride")
                   .agg(F.min(F.struct("stop_sequence", "at")).alias("on")))
        exits = F.filter("calls", lambda x: (x["stop_sequence"] > F.col("on.stop_sequence")) & (x["at"] >= F.col("on.at")))
        rode = (boarded.join(rides, "ride").select("origin", F.explode(exits).alias("exit"))
                .groupBy("origin", F.col("exit.place").alias("place")).agg(F.min("exit.at").alias("at")))
        walked = (rode.join(paths, "place").groupBy("origin", F.col("to_place").alias("place"))
                  .agg(F.min(F.col("at") + F.col("walk_s")).alias("at")).where(F.col("at") <= end_s))
        found = rode.withColumn("on_foot", F.lit(False)).unionByName(walked.withColumn("on_foot", F.lit(True)))
        known = best.groupBy("origin", "place", "on_foot").agg(F.min("at").alias("_known"))
        fresh = materialize(found.join(known, ["origin", "place", "on_foot"], "left").where("_known IS NULL OR at < _known").select(best.columns))
        best = best.unionByName(fresh)
        release_finished(best.sparkSession)
    reached = best.groupBy("origin", "place").agg(F.min("at").alias("at"))
    start = places.select("kind", "transit_system", F.col("stop_id").alias("origin"), F.col("place").alias("_from"))
    return (reached.withColumnRenamed("origin", "_from").join(start, "_from").join(places.select("place", "stop_id"), "place")
            .select("kind", "transit_system", "origin", "stop_id", "at"))


def reach_loss(planned: DataFrame, actual: DataFrame, stops: DataFrame, slice_s: tuple[float, float] = REACH_SLICE) -> DataFrame:
    """How many other stops riders reach from each stop in the slice by the timetable and as buses ran."""
    calls = planned.withColumn("kind", F.lit("planned")).unionByName(actual.withColumn("kind", F.lit("actual")), allowMissingColumns=True)
    served = planned.select("transit_system", "stop_id").distinct()
    origins = served.withColumn("kind", F.explode(F.array(F.lit("planned"), F.lit("actual"))))
    reached = stops_reached(calls, origins, materialize(nearby_stops(stops, REACH_WALK_M)), *slice_s)
    # Every origin is reached from itself, so none is missing here.
    other = F.col("stop_id") != F.col("origin")
    counts = reached.groupBy("transit_system", F.col("origin").alias("stop_id")).agg(
        F.count_if(other & (F.col("kind") == "planned")).alias("n_planned"), F.count_if(other & (F.col("kind") == "actual")).alias("n_actual"))
    return counts.withColumn("n_lost", F.col("n_planned") - F.col("n_actual"))
