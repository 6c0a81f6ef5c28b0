"""Route-step responses of a second matching service, flattened to GeoJSON features.

A response holds ``matchings[].legs[].steps[]``; each step carries a GeoJSON
``geometry``.  Only the first matching of a response is used, as the service
ranks its best matching first.  Long shapes are asked in pieces, and a piece may be
asked again: its latest answer that holds a matching counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.functions import geojson

STEP = ("struct<name:string, distance:double, duration:double, "
        "geometry:struct<type:string, coordinates:array<array<double>>>>")
RESPONSE_SCHEMA = f"struct<matchings:array<struct<legs:array<struct<steps:array<{STEP}>>>>>>"


def match_steps_flatten(responses: DataFrame) -> DataFrame:
    """One row per step of each piece's first matching: its piece, leg and step numbers
    and the step as GeoJSON Feature text with name and distance properties."""
    best = F.try_element_at(F.from_json("body", RESPONSE_SCHEMA)["matchings"], F.lit(1))
    usable = responses.select("shape_id", "chunk_num", "requested_at", best.alias("best")).where("best IS NOT NULL")
    latest = usable.groupBy("shape_id", "chunk_num").agg(F.max_by("best", "requested_at").alias("best"))
    legs = latest.select("shape_id", "chunk_num", F.posexplode("best.legs").alias("leg_num", "leg"))
    steps = legs.select("shape_id", "chunk_num", "leg_num", F.posexplode("leg.steps").alias("step_num", "s"))
    props = F.struct("shape_id", "chunk_num", "leg_num", "step_num", F.col("s.name").alias("name"),
                     F.col("s.distance").alias("distance"))
    return steps.select("shape_id", "chunk_num", "leg_num", "step_num", geojson.feature(F.col("s.geometry"), props).alias("feature"))


def write_steps_csv(features: DataFrame, path: str) -> None:
    """Write the step features as CSV with a header."""
    features.write.mode("overwrite").option("header", True).csv(path)
