"""Position reports: dedup into stored pings, runs, poll-to-poll diffs and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag import schemas
from buslag.functions.time import seconds_between, wall_clock_hour
from buslag.schemas import PING_KEY, RUN_KEY

PING_COLUMNS = [f.name for f in schemas.PINGS.fields]
_REPORT_VALUES = [c for c in schemas.REPORT_COLUMNS if c not in PING_KEY]


def run_id(*cols: str) -> "F.Column":
    """Stable 64-bit run id: a hash of the run's natural key.

    The same key gives the same id in every job and for any split of the input;
    ``run_id_collisions`` guards against hash collisions when runs are written.
    """
    cols = cols or tuple(RUN_KEY)
    return F.xxhash64(*[F.col(c) for c in cols])


def position_ingest(reports: DataFrame, keep_poll: bool = False) -> DataFrame:
    """One stored ping per distinct ping key, valued from its earliest poll.

    A report repeats over consecutive polls and may return, arrive late or twice;
    all copies collapse onto the copy with the smallest ``poll_id``.  Rows with a
    NULL key field are not stored (see ``report_quarantine``).  ``keep_poll`` adds that
    copy's ``poll_id``, by which copies from later deliveries can be weighed.
    """
    keyed = reports.where(" AND ".join(f"{c} IS NOT NULL" for c in PING_KEY))
    # Copies of a report are usually identical apart from the poll: a hash
    # aggregation on all report columns collapses them map-side first.
    copies = keyed.groupBy(*PING_KEY, *_REPORT_VALUES).agg(F.min("poll_id").alias("poll_id"))
    # What remains is hash-partitioned by run, so every per-run step downstream
    # (snapping, gap filling, progress windows) reuses this one layout.
    first = (copies.repartition(*RUN_KEY).groupBy(*PING_KEY)
             .agg(F.min_by(F.struct(*_REPORT_VALUES), F.col("poll_id")).alias("v"), F.min("poll_id").alias("poll_id")))
    return first.select(
        run_id().alias("run_id"),
        *[F.col(f"v.{c}").alias(c) if c not in PING_KEY else F.col(c) for c in schemas.REPORT_COLUMNS],
        F.struct(F.col("v.lon").alias("lon"), F.col("v.lat").alias("lat")).alias("the_geom"),
        *(["poll_id"] if keep_poll else []),
    )


def track_pings(reports: DataFrame) -> DataFrame:
    """The pings of ``position_ingest`` with run id, position and deviation only, as matching reads them.

    Single numbers are chosen by hash aggregation, so each ping is shuffled once and without its texts.
    Adding 0.0 turns -0.0 into 0.0, as grouping by the values does there.
    """
    keyed = reports.where(" AND ".join(f"{c} IS NOT NULL" for c in PING_KEY))
    first = keyed.groupBy(*PING_KEY).agg(*((F.min_by(c, "poll_id") + F.lit(0.0)).alias(c) for c in ("deviation", "lat", "lon")))
    return first.select(run_id().alias("run_id"), *PING_KEY, "deviation", "lat", "lon")


def service_date(df: DataFrame) -> DataFrame:
    """Add the partition column of the pings table: the date the trip started."""
    return df.withColumn("service_date", F.to_date("trip_start_time"))


def runs_of(pings: DataFrame) -> DataFrame:
    """The runs table: one row per (scheduled_trip_id, trip_start_time, vehicle_id)."""
    return (pings.groupBy("run_id", *RUN_KEY)
            .agg(F.count(F.lit(1)).alias("n_pings"),
                 F.min("datetime").alias("first_datetime"),
                 F.max("datetime").alias("last_datetime"))
            .select("run_id", *RUN_KEY, "n_pings", "first_datetime", "last_datetime"))


def assign_runs(reports: DataFrame) -> DataFrame:
    """Give every run a stable id and summarise its distinct pings."""
    return runs_of(position_ingest(reports))


def run_id_collisions(runs: DataFrame) -> DataFrame:
    """Run ids shared by more than one natural key (empty unless the hash collides)."""
    return runs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_keys")).where("n_keys > 1")


def latest_positions(pings: DataFrame) -> DataFrame:
    """Newest stored ping of each scheduled trip (not of each vehicle).

    Ties on datetime go to the smallest vehicle_id, then the earliest start time.
    The top-1 filter is planned as a window group limit, which trims each
    partition before the shuffle.
    """
    w = Window.partitionBy("scheduled_trip_id").orderBy(
        F.col("datetime").desc(), F.col("vehicle_id").asc(), F.col("trip_start_time").asc())
    return (pings.where(F.col("scheduled_trip_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("scheduled_trip_id", "datetime", "vehicle_id", "trip_start_time",
                    "deviation", "lat", "lon", "route_short_name"))


def poll_rows(reports: DataFrame) -> DataFrame:
    """Reports with copies inside one poll removed (a vehicle appears once per poll).

    The dedup hashes on (poll, vehicle), so even an oversized poll spreads over
    many tasks; per-poll counts afterwards aggregate map-side first.
    """
    return reports.dropDuplicates(["poll_id", "vehicle_id"])


def previous_polls(polls: DataFrame, bucket: int | None = 4096) -> DataFrame:
    """Map each poll_id to the greatest smaller poll_id present (NULL for the first).

    Poll ids are cut into fixed ranges so that the ordering work is spread over
    many tasks; only the per-range maxima, a tiny table, are ordered globally.
    ``bucket=None`` orders the ids in one step, for inputs holding few polls such
    as a stream's micro-batch.
    """
    if bucket is None:
        ids = polls.select("poll_id").distinct()
        return ids.withColumn("prev_poll_id", F.lag("poll_id").over(Window.orderBy("poll_id")))
    ids = polls.select("poll_id").distinct().withColumn("_b", F.floor(F.col("poll_id") / bucket))
    in_bucket = ids.withColumn("_prev", F.lag("poll_id").over(Window.partitionBy("_b").orderBy("poll_id")))
    bucket_max = (ids.groupBy("_b").agg(F.max("poll_id").alias("_bmax"))
                  .withColumn("_carry", F.lag("_bmax").over(Window.orderBy("_b"))))
    return (in_bucket.join(bucket_max.select("_b", "_carry"), "_b")
            .select("poll_id", F.coalesce("_prev", "_carry").alias("prev_poll_id")))


def mark_new(rows: DataFrame, bucket: int | None = 4096) -> DataFrame:
    """Flag each poll row that is new by the one-poll rule.

    A row is new unless the previous poll present holds a row with the same
    (scheduled_trip_id, vehicle_id, datetime), NULLs comparing equal.  Rows are
    unique per (poll_id, vehicle_id), so the last poll that showed a report tells it all.
    """
    same_report = Window.partitionBy("scheduled_trip_id", "vehicle_id", "datetime").orderBy("poll_id")
    shown = rows.withColumn("_shown_in", F.lag("poll_id").over(same_report)).join(previous_polls(rows, bucket), "poll_id")
    return (shown.withColumn("is_new", ~F.coalesce(F.col("_shown_in") == F.col("prev_poll_id"), F.lit(False)))
            .drop("_shown_in", "prev_poll_id"))


def snapshot_diff(reports: DataFrame) -> DataFrame:
    """Reports of each poll that were not in the previous poll."""
    cols = ["poll_id", "polled_at"] + schemas.REPORT_COLUMNS
    return mark_new(poll_rows(reports)).where("is_new").select(*cols)


def poll_stats(reports: DataFrame) -> DataFrame:
    """Pulled, new and stale report counts of every poll."""
    return (mark_new(poll_rows(reports)).groupBy("poll_id")
            .agg(F.min("polled_at").alias("polled_at"),
                 F.count(F.lit(1)).alias("n_pulled"),
                 F.count_if("is_new").alias("n_new"))
            .select("poll_id", "polled_at", "n_pulled", "n_new",
                    (F.col("n_pulled") - F.col("n_new")).alias("n_stale")))


def feed_staleness(reports: DataFrame) -> DataFrame:
    """Age of the feed's reports at each poll, in seconds."""
    age = seconds_between(F.col("datetime"), F.col("polled_at"))
    return (poll_rows(reports).withColumn("_age", age).groupBy("poll_id")
            .agg(F.min("polled_at").alias("polled_at"),
                 F.count(F.lit(1)).alias("n_vehicles"),
                 F.avg("_age").alias("mean_age_s"),
                 F.max("_age").alias("max_age_s"),
                 F.count_if(F.col("_age") > 60).alias("n_older_60")))


def report_quarantine(reports: DataFrame) -> DataFrame:
    """Rows that cannot be stored or placed, with the first check they fail."""
    no_key = F.greatest(*[F.col(c).isNull() for c in PING_KEY])
    bad_position = ((F.col("lat") < -90) | (F.col("lat") > 90) | (F.col("lon") < -180)
                    | (F.col("lon") > 180) | ((F.col("lat") == 0) & (F.col("lon") == 0)))
    reason = (F.when(no_key, "no_key")
              .when(F.coalesce(bad_position, F.lit(False)), "bad_position")
              .when(F.col("datetime") > F.col("polled_at"), "time_order"))
    return (reports.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("poll_id", "vehicle_id", "datetime", "lat", "lon", "scheduled_trip_id", "reason"))


def unknown_trip_reports(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """Scheduled trips named by the feed that the schedule lacks."""
    known = trips.select("scheduled_trip_id").where(F.col("scheduled_trip_id").isNotNull())
    return (reports.where(F.col("scheduled_trip_id").isNotNull())
            .join(known, "scheduled_trip_id", "left_anti")
            .groupBy("scheduled_trip_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("trip_start_time", "vehicle_id", "datetime")).alias("n_pings"),
                 F.count_distinct("vehicle_id").alias("n_vehicles"),
                 F.min("datetime").alias("first_datetime"),
                 F.max("datetime").alias("last_datetime")))


def run_delay_gain(pings: DataFrame) -> DataFrame:
    """Deviation gained by each run from its first to its last report."""
    p = pings.where(F.col("deviation").isNotNull())
    g = (p.groupBy(*RUN_KEY)
         .agg(F.min_by(F.struct("route_short_name", "deviation"), "datetime").alias("_first"),
              F.max_by("deviation", "datetime").alias("last_deviation"),
              F.count(F.lit(1)).alias("n_pings"),
              F.min("datetime").alias("_t0"), F.max("datetime").alias("_t1")))
    return g.select(
        *RUN_KEY,
        F.col("_first.route_short_name").alias("route_short_name"),
        F.col("_first.deviation").alias("first_deviation"),
        "last_deviation",
        (F.col("last_deviation") - F.col("_first.deviation")).alias("gain"),
        "n_pings",
        seconds_between(F.col("_t0"), F.col("_t1")).alias("duration_s"),
    )


def route_delay_summary(gains: DataFrame) -> DataFrame:
    """Runs and end-to-end delay gained per route and start hour."""
    return (gains.groupBy("route_short_name", F.hour("trip_start_time").alias("start_hour"))
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.avg("gain").alias("mean_gain"),
                 F.max("gain").alias("max_gain"),
                 F.count_if(F.col("gain") > 0).alias("n_late_runs")))


def layover_recovery(pings: DataFrame, trips: DataFrame, longest_min: float = 60.0) -> DataFrame:
    """Lateness that buses shed between two trips, by route and direction of the earlier trip and hour of its end.

    A layover lies between two successive runs of one bus that the timetable parts by at most
    ``longest_min`` minutes.  Only pings with a deviation count.
    """
    lines = trips.select("scheduled_trip_id", "transit_system", "route_id", "direction_id")
    runs = (pings.where("deviation IS NOT NULL").groupBy(*RUN_KEY)
            .agg(F.min_by("deviation", "datetime").alias("first_deviation"),
                 F.max_by(F.struct("trip_end_time", "deviation"), "datetime").alias("_last"))
            .select(*RUN_KEY, "first_deviation", F.col("_last.trip_end_time").alias("trip_end_time"), F.col("_last.deviation").alias("late_in"))
            .join(lines, "scheduled_trip_id"))
    bus = Window.partitionBy("transit_system", "vehicle_id").orderBy("trip_start_time", "scheduled_trip_id")
    layovers = (runs.withColumn("late_out", F.lead("first_deviation").over(bus))
                .withColumn("planned_min", seconds_between(F.col("trip_end_time"), F.lead("trip_start_time").over(bus)) / 60)
                .where(F.col("planned_min").between(0, longest_min)))
    means = layovers.groupBy("transit_system", "route_id", "direction_id", F.hour("trip_end_time").alias("hour")).agg(
        F.count("*").alias("n_layovers"), F.avg("planned_min").alias("planned_min"), F.avg("late_in").alias("late_in"),
        F.avg("late_out").alias("late_out"), F.count_if(F.col("planned_min") < F.col("late_in")).alias("n_too_short"))
    return means.select("transit_system", "route_id", "direction_id", "hour", "n_layovers", "planned_min", "late_in", "late_out",
                        (F.col("late_in") - F.col("late_out")).alias("recovered"), "n_too_short")


def route_vehicles_approx(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buses per route and hour (HyperLogLog++ sketch)."""
    return (reports.where(F.col("route_short_name").isNotNull())
            .groupBy("route_short_name", wall_clock_hour(F.col("polled_at")).alias("hour"))
            .agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("n_vehicles_est"),
                 F.count(F.lit(1)).alias("n_rows")))
