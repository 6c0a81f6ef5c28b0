"""The schedule files beyond trips, shapes and stops, bound by their header names.

The files arrive as text, one row per line.  A header names the columns in any order;
each record is split once and its values are looked up by name, so column order never
matters.  Headers are one row per file and system, the only side that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = {
    "agency": "agency_id agency_name agency_url agency_timezone agency_lang agency_phone agency_fare_url",
    "calendar": "service_id monday tuesday wednesday thursday friday saturday sunday start_date end_date",
    "calendar_dates": "service_id date exception_type",
    "fare_attributes": "fare_id price currency_type payment_method transfers transfer_duration",
    "fare_rules": "fare_id route_id origin_id destination_id contains_id",
    "feed_info": "feed_publisher_name feed_publisher_url feed_lang feed_start_date feed_end_date feed_version",
    "frequencies": "trip_id start_time end_time headway_secs exact_times",
    "routes": "route_id agency_id route_short_name route_long_name route_desc route_type route_url route_color route_text_color",
    "stop_times": "trip_id arrival_time departure_time stop_id stop_sequence stop_headsign pickup_type drop_off_type shape_dist_traveled",
    "transfers": "from_stop_id to_stop_id transfer_type min_transfer_time",
}


def _values(line: str) -> Column:
    """The values of a CSV line; quotes around a value go, doubled quotes inside it become one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    return F.transform(raw, lambda v: F.when(
        v.startswith('"'), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v))


def schedule_table(files: DataFrame, name: str) -> DataFrame:
    """All records of one file of every system as text; empty and absent values are NULL.

    Records with another number of values than their header are left out.
    """
    lines = files.filter(F.col("file_name") == f"{name}.txt")
    headers = lines.filter("line_num = 1").dropDuplicates(["transit_system"]).select("transit_system", _values("line").alias("_names"))
    records = lines.filter("line_num > 1").select("transit_system", _values("line").alias("_values"))
    value = lambda c: F.nullif(F.try_element_at("_values", F.nullif(F.array_position("_names", c), F.lit(0)).cast("int")), F.lit(""))
    return (records.join(F.broadcast(headers), "transit_system").filter(F.size("_names") == F.size("_values"))
            .select("transit_system", *(value(c).alias(c) for c in COLUMNS[name].split())))


def clock_seconds(text: str) -> Column:
    """Seconds since 0:00:00 of H:MM:SS or HH:MM:SS, which may pass 24 hours; NULL for other text."""
    part = lambda k: F.split(text, ":")[k].cast("long")
    return F.when(F.col(text).rlike(r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$"), part(0) * 3600 + part(1) * 60 + part(2))


def stop_times(files: DataFrame) -> DataFrame:
    """Records of stop_times with their times also in seconds."""
    return (schedule_table(files, "stop_times")
            .withColumns({f"{c}_seconds": clock_seconds(c) for c in ("arrival_time", "departure_time")})
            .select("transit_system", "trip_id", "arrival_time", "arrival_time_seconds", "departure_time", "departure_time_seconds",
                    "stop_id", "stop_sequence", "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled"))


# Columns that name rows of other tables: the checked column and the tables and columns that must hold its values.
REFERENCES = {
    "trips.route_id": ["routes.route_id"],
    "trips.service_id": ["calendar.service_id", "calendar_dates.service_id"],
    "stop_times.trip_id": ["trips.trip_id"],
    "stop_times.stop_id": ["stops.stop_id"],
    "routes.agency_id": ["agency.agency_id"],
}


def schedule_audit(files: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Values of the schedule that name a row which the same system lacks, and how many rows hold them.

    Values are counted before they are looked up, so the long stop_times table only sends one row per
    value and task through the shuffle.  NULL values name nothing and aren't reported.
    """
    stored = {"trips": trips, "stops": stops}

    def values(place: str) -> DataFrame:
        name, column = place.split(".")
        table = stored[name] if name in stored else schedule_table(files, name)
        return table.select("transit_system", F.col(column).alias("missing_value")).where("missing_value IS NOT NULL")

    found = None
    for check, places in REFERENCES.items():
        held = values(check).groupBy("transit_system", "missing_value").agg(F.count("*").alias("n_rows"))
        for place in places:
            held = held.join(values(place), ["transit_system", "missing_value"], "left_anti")
        missing = held.select("transit_system", F.lit(check).alias("check_name"), "missing_value", "n_rows")
        found = missing if found is None else found.unionByName(missing)
    return found
