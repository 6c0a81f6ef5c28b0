"""Service that the timetable promises for one day, against what ran: missed trips and waits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslag.functions.time import seconds_between

# Rush periods in seconds after midnight, ends included.
PERIODS = {"am": (6 * 3600 + 1800, 10 * 3600), "pm": (15 * 3600 + 1800, 19 * 3600 + 1800)}
GROUP = ["transit_system", "route_id", "direction_id", "stop_id", "period"]


def running_services(calendar: DataFrame, calendar_dates: DataFrame, day: date) -> DataFrame:
    """Services that run on ``day``: those of its weekday, plus added and minus removed exceptions."""
    text, weekday = day.strftime("%Y%m%d"), day.strftime("%A").lower()
    weekly = calendar.where((F.col(weekday) == "1") & F.lit(text).between(F.col("start_date"), F.col("end_date")))
    exceptions = calendar_dates.where(F.col("date") == text).select("transit_system", "service_id", "exception_type")
    key = ["transit_system", "service_id"]
    return (weekly.select(*key).join(exceptions.where("exception_type = '2'"), key, "left_anti")
            .unionByName(exceptions.where("exception_type = '1'").select(*key)).distinct())


def due_trips(trips: DataFrame, services: DataFrame) -> DataFrame:
    """``scheduled_trip_id`` of every trip that runs under one of the services, once."""
    return (trips.where("scheduled_trip_id IS NOT NULL").join(services, ["transit_system", "service_id"], "left_semi")
            .select("scheduled_trip_id").distinct())


def period_of(seconds: Column) -> Column:
    """The rush period of a time in seconds after midnight, or NULL."""
    found = F.lit(None).cast("string")
    for name, (start, end) in PERIODS.items():
        found = F.when(seconds.between(start, end), F.lit(name)).otherwise(found)
    return found


def trip_delivery(due: DataFrame, trips: DataFrame, stop_times: DataFrame, reports: DataFrame) -> DataFrame:
    """Every due trip that starts in a rush period: its route, start in seconds and whether it ``ran``.

    A trip starts at its earliest departure.  It ran if any report names it.
    """
    starts = stop_times.groupBy("transit_system", "trip_id").agg(F.min("departure_time_seconds").alias("start_s"))
    known = trips.select("scheduled_trip_id", "transit_system", "trip_id", "route_id").join(due, "scheduled_trip_id", "left_semi")
    seen = reports.where("scheduled_trip_id IS NOT NULL").select("scheduled_trip_id").distinct().withColumn("_seen", F.lit(True))
    return (known.join(starts, ["transit_system", "trip_id"]).where(period_of(F.col("start_s")).isNotNull())
            .join(seen, "scheduled_trip_id", "left")
            .select("scheduled_trip_id", "transit_system", "route_id", "start_s", F.col("_seen").isNotNull().alias("ran")))


def service_delivered(delivery: DataFrame) -> DataFrame:
    """Due, run and missed trips per route and hour of their start."""
    counts = (delivery.groupBy("transit_system", "route_id", F.floor(F.col("start_s") / 3600).cast("int").alias("hour"))
              .agg(F.count("*").alias("n_due"), F.count_if("ran").alias("n_run")))
    return counts.select("*", (F.col("n_due") - F.col("n_run")).alias("n_missed"), (F.col("n_run") / F.col("n_due")).alias("share_run"))


def missed_trips(delivery: DataFrame) -> DataFrame:
    """Due trips that no report names."""
    return delivery.where("NOT ran").drop("ran")


def excess_wait(arrivals: DataFrame, calls: DataFrame, due: DataFrame, trips: DataFrame, day: date) -> DataFrame:
    """How much longer riders wait at each stop than planned, by route, direction and rush period.

    Riders come at random, so a gap between buses is met as often as it is long, and half of it
    is waited: the mean wait is the sum of squared gaps over twice their sum.
    """
    midnight = F.lit(day.isoformat()).cast("timestamp_ntz")
    times = arrivals.where("arrived_at IS NOT NULL").select("scheduled_trip_id", "stop_id", seconds_between(midnight, F.col("arrived_at")).alias("at"),
                                                            F.lit(True).alias("actual"))
    planned = calls.join(due, "scheduled_trip_id", "left_semi").where("arrival_time_seconds IS NOT NULL").select(
        "scheduled_trip_id", "stop_id", F.col("arrival_time_seconds").cast("double").alias("at"), F.lit(False).alias("actual"))
    grouped = (times.unionByName(planned).withColumn("period", period_of(F.col("at"))).where("period IS NOT NULL")
               .join(trips.select("scheduled_trip_id", "transit_system", "route_id", "direction_id"), "scheduled_trip_id"))
    # One shuffle by group; planned and actual times are told apart inside it.
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*GROUP, "actual").orderBy("at"))
    gaps = grouped.repartition(*GROUP).withColumn("gap", gap)

    def wait(which: str) -> Column:
        chosen = F.when(F.expr(which), F.col("gap"))
        return F.sum(chosen * chosen) / F.nullif(2 * F.sum(chosen), F.lit(0.0))

    waits = gaps.groupBy(*GROUP).agg(F.count_if("actual").alias("n_arrivals"), F.count_if(~F.col("actual")).alias("_planned"),
                                     wait("actual").alias("actual_wait_s"), wait("NOT actual").alias("planned_wait_s"))
    return (waits.where("n_arrivals >= 2 AND _planned >= 2").drop("_planned")
            .withColumn("excess_wait_s", F.col("actual_wait_s") - F.col("planned_wait_s")))
