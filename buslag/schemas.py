"""Declared schemas of the stored tables and the geometry carriers.

Geometry is kept as plain structs so Catalyst can compute on it:
``point`` is ``struct<lon:double, lat:double>``, a ``line`` is an array of points
and a multi-part line is an array of lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINE = T.ArrayType(POINT)
MULTILINE = T.ArrayType(LINE)

COORD = T.DecimalType(10, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VEHICLE_REPORTS = _schema(
    ("poll_id", T.LongType()),
    ("polled_at", T.TimestampNTZType()),
    ("datetime", T.TimestampNTZType()),
    ("deviation", T.DoubleType()),
    ("direction_num", T.IntegerType()),
    ("direction_text", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("route_short_name", T.StringType()),
    ("trip_end_time", T.TimestampNTZType()),
    ("trip_headsign", T.StringType()),
    ("scheduled_trip_id", T.LongType()),
    ("trip_start_time", T.TimestampNTZType()),
    ("vehicle_id", T.StringType()),
)

# Report columns in the order the stored pings table and the parsers use.
REPORT_COLUMNS = [f.name for f in VEHICLE_REPORTS.fields if f.name not in ("poll_id", "polled_at")]

POLL_PAYLOADS = _schema(
    ("poll_id", T.LongType()),
    ("polled_at", T.TimestampNTZType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
)

TRIPS = _schema(
    ("route_id", T.StringType()),
    ("service_id", T.StringType()),
    ("trip_id", T.StringType()),
    ("scheduled_trip_id", T.LongType()),
    ("trip_headsign", T.StringType()),
    ("trip_short_name", T.StringType()),
    ("direction_id", T.IntegerType()),
    ("block_id", T.StringType()),
    ("shape_id", T.StringType()),
    ("wheelchair_accessible", T.IntegerType()),
    ("bikes_allowed", T.IntegerType()),
    ("transit_system", T.StringType()),
)

SHAPES = _schema(
    ("shape_id", T.StringType()),
    ("shape_pt_lat", COORD),
    ("shape_pt_lon", COORD),
    ("shape_pt_sequence", T.IntegerType()),
    ("shape_dist_traveled", T.StringType()),
    ("transit_system", T.StringType()),
)

STOPS = _schema(
    ("stop_id", T.StringType()),
    ("stop_code", T.StringType()),
    ("stop_name", T.StringType()),
    ("stop_desc", T.StringType()),
    ("stop_lat", COORD),
    ("stop_lon", COORD),
    ("zone_id", T.StringType()),
    ("stop_url", T.StringType()),
    ("location_type", T.StringType()),
    ("parent_station", T.StringType()),
    ("stop_timezone", T.StringType()),
    ("wheelchair_boarding", T.IntegerType()),
    ("transit_system", T.StringType()),
)

ROADS = _schema(
    ("way_id", T.LongType()),
    ("name", T.StringType()),
    ("type", T.StringType()),
    ("z_order", T.IntegerType()),
    ("the_geom", MULTILINE),
)

TRACE_RESPONSES = _schema(
    ("shape_id", T.StringType()),
    ("requested_at", T.TimestampNTZType()),
    ("body", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "vehicle_reports": VEHICLE_REPORTS,
    "poll_payloads": POLL_PAYLOADS,
    "trips": TRIPS,
    "shapes": SHAPES,
    "stops": STOPS,
    "roads": ROADS,
    "trace_responses": TRACE_RESPONSES,
}

# Stored pings: one row per distinct ping key, with run id and point geometry.
PINGS = _schema(
    ("run_id", T.LongType()),
    *[(f.name, f.dataType) for f in VEHICLE_REPORTS.fields if f.name not in ("poll_id", "polled_at")],
    ("the_geom", POINT),
)

RUN_KEY = ["scheduled_trip_id", "trip_start_time", "vehicle_id"]
PING_KEY = RUN_KEY + ["datetime"]
SPAN = ["way_id", "start_point_num", "end_point_num"]

# Edge attributes copied onto every matched ping row.
EDGE_ATTRS = ["way_id", "start_point_num", "end_point_num", "begin_heading", "end_heading",
              "weighted_grade", "speed", "road_class", "length", "shape_id", "edge_seq_num"]

MATCHED_COLUMNS = ["run_id"] + RUN_KEY + ["datetime", "deviation"] + EDGE_ATTRS + ["dist_meters", "interp"]
