"""Road shapefiles (.shp polylines with a .dbf attribute table) as a DataFrame.

Files are read with the ``binaryFile`` source, each ``.shp`` is paired with the
``.dbf`` of the same stem, and each pair is decoded in one task, so a folder of
many files loads in parallel.  Only polyline shapes (type 3, also 13 and 23 with
their extra measures ignored) and null shapes are decoded.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROADS_DDL = "way_id bigint, name string, type string, z_order int, the_geom array<array<struct<lon:double,lat:double>>>"
POLYLINE_TYPES = {3, 13, 23}
# Source attribute names of the road table and the names they are stored under.
RENAMES = {"osm_id": "way_id", "name": "name", "type": "type", "z_order": "z_order"}


def decode_polylines(shp: bytes) -> list:
    """Geometries of a .shp file in record order: a list of parts of (lon, lat), or None."""
    out = []
    pos = 100
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", body[:4])[0] if len(body) >= 4 else 0
        if kind not in POLYLINE_TYPES:
            out.append(None)
            continue
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        xy = struct.unpack(f"<{2 * n_points}d", body[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
        bounds = starts + [n_points]
        out.append([[{"lon": xy[2 * i], "lat": xy[2 * i + 1]} for i in range(bounds[k], bounds[k + 1])]
                    for k in range(n_parts)])
    return out


def decode_dbf(dbf: bytes) -> list[dict | None]:
    """Attribute rows of a .dbf file as text (NULL for blanks), rows marked as deleted as None."""
    n_rows, header_len, row_len = struct.unpack("<IHH", dbf[4:12])
    fields, pos = [], 32
    while dbf[pos] != 0x0D:
        name = dbf[pos:pos + 11].split(b"\x00")[0].decode("ascii").lower()
        fields.append((name, chr(dbf[pos + 11]), dbf[pos + 16]))
        pos += 32
    rows = []
    for r in range(n_rows):
        rec = dbf[header_len + r * row_len:header_len + (r + 1) * row_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        offset, row = 1, {}
        for name, _, width in fields:
            text = rec[offset:offset + width].decode("utf-8", errors="replace").strip()
            row[name] = text or None
            offset += width
        rows.append(row)
    return rows


_POINT = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
_ARROW_SCHEMA = pa.schema([("way_id", pa.int64()), ("name", pa.string()), ("type", pa.string()),
                           ("z_order", pa.int32()), ("the_geom", pa.list_(pa.list_(_POINT)))])


def _whole(text: str | None) -> int | None:
    """A whole number, read digit by digit: ids can be larger than a double holds exactly."""
    whole, _, rest = (text or "").partition(".")
    return int(whole) if whole.lstrip("+-").isdecimal() and not rest.strip("0") else None


def _decode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shp, dbf in zip(batch.column("shp").to_pylist(), batch.column("dbf").to_pylist()):
            # A record's line goes with its attributes, so a deleted record takes its line along.
            kept = [(line, row) for line, row in zip(decode_polylines(shp), decode_dbf(dbf)) if row is not None]
            geoms = [line for line, _ in kept]
            col = {dst: [row.get(src) for _, row in kept] for src, dst in RENAMES.items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([_whole(v) for v in col["way_id"]], pa.int64()),
                 pa.array(col["name"], pa.string()), pa.array(col["type"], pa.string()),
                 pa.array([_whole(v) for v in col["z_order"]], pa.int32()),
                 pa.array(geoms, pa.list_(pa.list_(_POINT)))],
                schema=_ARROW_SCHEMA)


def roads_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roads from every ``.shp``/``.dbf`` pair in ``folder``: way_id, name, type,
    z_order and the multi-part line geometry, parts and vertices in file order."""
    def files(ext: str) -> DataFrame:
        df = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{ext}").load(folder)
        return df.select(F.regexp_extract("path", r"([^/]+)\.[^.]+$", 1).alias("stem"),
                         F.col("content").alias(ext))

    pairs = files("shp").join(files("dbf"), "stem").repartition("stem")
    return pairs.select("shp", "dbf").mapInArrow(_decode_pairs, ROADS_DDL)


def roads_from_files(files: DataFrame) -> DataFrame:
    """Roads from a table that holds one ``shp`` and ``dbf`` pair of binaries per row."""
    return files.select("shp", "dbf").mapInArrow(_decode_pairs, ROADS_DDL)
