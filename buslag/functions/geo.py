"""Geometry as column expressions over ``struct<lon, lat>`` points.

Planar measures work in degrees, as the delay pipeline's radius tests do.  Metre
measures use the WGS84 ellipsoid's local radii of curvature, which is exact to
well under a centimetre at street scale.  Everything here is a native Catalyst
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Origin near which the degree/metre factors are taken (lon, lat).
REFERENCE_ORIGIN = (-77.0436967, 38.8996135)


def geodesic_distance_m(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """WGS84 geodesic distance in metres (Vincenty's inverse method), for constants."""
    a, f = WGS84_A, WGS84_F
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sin_lam, cosU1 * sinU2 - sinU1 * cosU2 * cos_lam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sin_lam / sin_sigma
        cos2_alpha = 1 - sin_alpha ** 2
        cos_2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        lam_prev = lam
        lam = L + (1 - C) * f * sin_alpha * (
            sigma + C * sin_sigma * (cos_2sm + C * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        if abs(lam - lam_prev) < 1e-13:
            break
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    d_sigma = B * sin_sigma * (cos_2sm + B / 4 * (cos_sigma * (-1 + 2 * cos_2sm ** 2)
                                                 - B / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2)
                                                 * (-3 + 4 * cos_2sm ** 2)))
    return b * A * (sigma - d_sigma)


@dataclass(frozen=True)
class DegreeConversion:
    """Metres spanned by one degree east (m2lon) and north (m2lat) near an origin.

    ``mrad`` is the length in degrees of the diagonal of a one-metre square; radii
    written as ``k * mrad`` are the pipeline's "k metres" in degree space.
    """

    m2lon: float
    m2lat: float

    @property
    def lon2m(self) -> float:
        return 1.0 / self.m2lon

    @property
    def lat2m(self) -> float:
        return 1.0 / self.m2lat

    @property
    def mrad(self) -> float:
        return math.hypot(self.lon2m, self.lat2m)


def degree_conversion(origin: tuple[float, float] = REFERENCE_ORIGIN) -> DegreeConversion:
    lon, lat = origin
    return DegreeConversion(
        m2lon=geodesic_distance_m(lon + 1.0, lat, lon, lat),
        m2lat=geodesic_distance_m(lon, lat + 1.0, lon, lat),
    )


def point(lon: Column, lat: Column) -> Column:
    """Point struct from two numeric columns (decimal input becomes double)."""
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def metres_per_degree(lat: Column) -> tuple[Column, Column]:
    """(metres per degree of longitude, metres per degree of latitude) at ``lat``."""
    phi = F.radians(lat)
    w = 1 - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    meridian = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    normal = F.lit(WGS84_A) / F.sqrt(w)
    k = math.pi / 180.0
    return normal * F.cos(phi) * F.lit(k), meridian * F.lit(k)


def planar_segment_distance(px: Column, py: Column, ax: Column, ay: Column,
                            bx: Column, by: Column) -> Column:
    """Planar distance from a point to a segment, in the input's units."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / len2))) \
         .otherwise(F.lit(0.0))
    qx, qy = ax + t * dx, ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def pair_distance_m(a: Column, b: Column) -> Column:
    """Ellipsoidal distance in metres between two nearby points, scaled at their mid-latitude."""
    kx, ky = metres_per_degree((a["lat"] + b["lat"]) / 2)
    dx = (b["lon"] - a["lon"]) * kx
    dy = (b["lat"] - a["lat"]) * ky
    return F.sqrt(dx * dx + dy * dy)


def line_length_m(line: Column) -> Column:
    """Length in metres of a line: the sum of its consecutive point distances."""
    n = F.size(line)
    steps = F.zip_with(F.slice(line, 1, F.greatest(n - 1, F.lit(0))),
                       F.slice(line, F.lit(2), F.greatest(n - 1, F.lit(0))),
                       lambda a, b: pair_distance_m(a, b))
    return F.when(n <= 1, F.lit(0.0)).otherwise(F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d))


def line_segments(line: Column) -> Column:
    """Array of ``struct<ax, ay, bx, by>`` segments of a line; a one-point line gives one
    zero-length segment so that it can still be measured."""
    n = F.size(line)
    pairs = F.zip_with(F.slice(line, 1, F.greatest(n - 1, F.lit(1))),
                       F.slice(line, F.lit(2), F.greatest(n - 1, F.lit(1))),
                       lambda a, b: F.struct(a["lon"].alias("ax"), a["lat"].alias("ay"),
                                             b["lon"].alias("bx"), b["lat"].alias("by")))
    single = F.array(F.struct(line[0]["lon"].alias("ax"), line[0]["lat"].alias("ay"),
                              line[0]["lon"].alias("bx"), line[0]["lat"].alias("by")))
    return F.when(n == 1, single).when(n >= 2, pairs)


def line_planar_distance(px: Column, py: Column, line: Column) -> Column:
    """Least planar distance in degrees from a point to any segment of a line."""
    dists = F.transform(line_segments(line),
                        lambda s: planar_segment_distance(px, py, s["ax"], s["ay"], s["bx"], s["by"]))
    return F.array_min(dists)
