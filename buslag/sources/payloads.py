"""Raw fleet-feed poll bodies: parse into report rows, and list the bodies that fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feed field (matched ignoring case) -> stored column and type.
FEED_FIELDS = [
    ("datetime", "datetime", "timestamp_ntz"),
    ("deviation", "deviation", "double"),
    ("directionnum", "direction_num", "int"),
    ("directiontext", "direction_text", "string"),
    ("lat", "lat", "double"),
    ("lon", "lon", "double"),
    ("routeid", "route_short_name", "string"),
    ("tripendtime", "trip_end_time", "timestamp_ntz"),
    ("tripheadsign", "trip_headsign", "string"),
    ("tripid", "scheduled_trip_id", "bigint"),
    ("tripstarttime", "trip_start_time", "timestamp_ntz"),
    ("vehicleid", "vehicle_id", "string"),
]

_TOP = "map<string,string>"
_ITEMS = "array<string>"  # items are parsed one by one, so a bad one spoils no other


def _lookup(m: Column, lower_key: str) -> Column:
    """Value of the first key equal to ``lower_key`` ignoring case, as raw JSON text."""
    return F.try_element_at(F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == F.lit(lower_key))), F.lit(1))


def _positions_text(body: Column) -> Column:
    """The BusPositions value of a JSON object body, as text; NULL when absent."""
    return _lookup(F.from_json(body, _TOP), "buspositions")


def _typed(raw: Column, dtype: str) -> Column:
    value = F.nullif(raw, F.lit(""))
    return value if dtype == "string" else value.try_cast(dtype)


def distinct_polls(payloads: DataFrame) -> DataFrame:
    """One row per poll_id; a poll delivered twice arrives as identical rows."""
    return payloads.dropDuplicates(["poll_id"])


def positions_parse(payloads: DataFrame) -> DataFrame:
    """Flatten poll bodies into typed report rows with the stored column names.

    Only status-200 bodies that are JSON objects holding a ``BusPositions`` array
    are read.  Keys match ignoring case; empty strings, JSON nulls and missing
    fields become NULL, and values that do not convert become NULL.  An array item
    that is no object gives a row without values.
    """
    items = (distinct_polls(payloads).where(F.col("status") == 200)
             .select("poll_id", "polled_at",
                     F.from_json(_positions_text(F.col("body")), _ITEMS).alias("_items"))
             .select("poll_id", "polled_at", F.explode("_items").alias("_item"))
             .withColumn("_item", F.from_json("_item", _TOP)))
    return items.select("poll_id", "polled_at",
                        *[_typed(_lookup(F.col("_item"), key), dtype).alias(name)
                          for key, name, dtype in FEED_FIELDS])


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Polls whose body yields no report rows, with the reason.

    'status' for a non-200 answer, 'unparsable' for text that is not JSON and
    'no_positions' for JSON without a BusPositions array.  A valid empty array is
    not a reject.
    """
    polls = distinct_polls(payloads)
    is_json = F.try_parse_json(F.col("body")).isNotNull()
    has_array = F.from_json(_positions_text(F.col("body")), "array<string>").isNotNull()
    reason = (F.when(F.col("status") != 200, "status")
              .when(~is_json & ~F.coalesce(has_array, F.lit(False)), "unparsable")  # repeated keys are read
              .when(~F.coalesce(has_array, F.lit(False)), "no_positions"))
    return (polls.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("poll_id", "polled_at", "status", "reason",
                    F.char_length("body").cast("int").alias("body_chars")))
