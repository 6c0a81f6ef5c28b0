"""GeoJSON text built with ``to_json`` over structs, coordinates in [lon, lat] order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep NULL properties as JSON null instead of dropping the key.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _coords(p: Column) -> Column:
    return F.array(p["lon"], p["lat"])


def point_geometry(p: Column) -> Column:
    return F.struct(F.lit("Point").alias("type"), _coords(p).alias("coordinates"))


def linestring_geometry(line: Column) -> Column:
    return F.struct(F.lit("LineString").alias("type"),
                    F.transform(line, _coords).alias("coordinates"))


def multilinestring_geometry(lines: Column) -> Column:
    return F.struct(F.lit("MultiLineString").alias("type"),
                    F.transform(lines, lambda line: F.transform(line, _coords)).alias("coordinates"))


def feature(geometry: Column, properties: Column) -> Column:
    """GeoJSON Feature text."""
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                              properties.alias("properties")), JSON_OPTIONS)


def geometry_json(geometry: Column) -> Column:
    return F.to_json(geometry, JSON_OPTIONS)
