"""GTFS schedule files: ``<table>.txt`` CSV bound by header name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from buslag import schemas
from buslag.sources.tables import conform

GTFS_TABLES = {"trips": schemas.TRIPS, "shapes": schemas.SHAPES, "stops": schemas.STOPS}


def read_gtfs_csv(spark: SparkSession, folder: str, table: str, transit_system: str | None = None) -> DataFrame:
    """Read one GTFS file by its header; columns bind by name, absent ones become NULL.

    Values are read as text and converted to the declared types; a value that does
    not convert becomes NULL.  GTFS times stay text because they may pass 24:00.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .csv(os.path.join(folder, f"{table}.txt")))
    if transit_system is not None and "transit_system" not in [c.lower() for c in raw.columns]:
        from pyspark.sql import functions as F
        raw = raw.withColumn("transit_system", F.lit(transit_system))
    return conform(raw, GTFS_TABLES[table], lenient=True)
