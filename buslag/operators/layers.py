"""Map layers: GeoJSON features for hotspots, bus streets, routes and trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.functions import geojson
from buslag.schemas import RUN_KEY, SPAN


def hotspot_geojson(hotspots: DataFrame) -> DataFrame:
    """One LineString feature per hotspot span, with its mean gain and run count."""
    props = F.struct(*SPAN, "avg_deviation_change", "n_runs")
    return hotspots.select(*SPAN, geojson.feature(geojson.linestring_geometry(F.col("the_geom")), props)
                           .alias("feature"))


def bus_layer_features(nearest: DataFrame) -> DataFrame:
    """One MultiLineString feature per ranked bus-layer road."""
    props = F.struct("way_id", "name", "type", "z_order")
    return nearest.select("rank", "way_id",
                          geojson.feature(geojson.multilinestring_geometry(F.col("the_geom")), props)
                          .alias("feature"))


def route_layers(route_id: str, trips: DataFrame, lines: DataFrame, decoded: DataFrame,
                 pings: DataFrame) -> DataFrame:
    """A route's planned shapes, matched shapes and pings as GeoJSON features."""
    route_trips = trips.where(F.col("route_id") == route_id)
    shape_ids = route_trips.select("shape_id").where(F.col("shape_id").isNotNull()).distinct()
    planned = (lines.join(shape_ids, "shape_id", "left_semi")
               .select(F.lit("planned").alias("layer"), F.col("shape_id").alias("feature_id"),
                       geojson.linestring_geometry(F.col("the_geom")).alias("g")))
    matched_lines = (decoded.join(shape_ids, "shape_id", "left_semi").groupBy("shape_id")
                     .agg(F.array_sort(F.collect_list(F.struct("shape_seq_num", "lon", "lat"))).alias("_p")))
    matched = matched_lines.select(
        F.lit("matched").alias("layer"), F.col("shape_id").alias("feature_id"),
        geojson.linestring_geometry(F.transform("_p", lambda p: F.struct(p["lon"].alias("lon"),
                                                                         p["lat"].alias("lat")))).alias("g"))
    trip_ids = route_trips.select("scheduled_trip_id").where(F.col("scheduled_trip_id").isNotNull()).distinct()
    fid = F.concat_ws("|", F.col("scheduled_trip_id").cast("string"), F.col("vehicle_id"),
                      F.date_format("datetime", "yyyy-MM-dd'T'HH:mm:ss"))
    ping_rows = (pings.join(trip_ids, "scheduled_trip_id", "left_semi")
                 .select(F.lit("ping").alias("layer"), fid.alias("feature_id"),
                         geojson.point_geometry(F.struct("lon", "lat")).alias("g")))
    cols = ["layer", "feature_id"]
    as_text = lambda df: df.select(*cols, geojson.feature(F.col("g"), F.struct(F.col("feature_id")))
                                   .alias("feature"))
    return as_text(planned).unionByName(as_text(matched)).unionByName(as_text(ping_rows))


def street_ways(roads: DataFrame, street: str) -> DataFrame:
    """Ways with one street name, which matches after trimming blanks, ignoring case."""
    return roads.where(F.lower(F.trim("name")) == street.strip().lower()).select("way_id")


def road_trajectories(snapped: DataFrame, pings: DataFrame, roads: DataFrame, street: str) -> DataFrame:
    """Time-ordered positions of every run on the roads with one street name.

    Each group is one run on one way, so the collected point list stays small.
    """
    ways = street_ways(roads, street)
    rows = (snapped.where(F.col("interp") == 0).join(ways, "way_id", "left_semi")
            .select(*RUN_KEY, "datetime", "way_id"))
    pos = pings.select(*RUN_KEY, "datetime", "lon", "lat", "deviation")
    return (rows.join(pos, [*RUN_KEY, "datetime"])
            .groupBy(*RUN_KEY, "way_id")
            .agg(F.array_sort(F.collect_list(F.struct("datetime", "lon", "lat", "deviation"))).alias("points")))
