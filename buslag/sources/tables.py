"""Read stored tables by column name against their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buslag import schemas


def conform(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Bind columns by name, cast to the declared type, add absent columns as typed NULLs.

    Extra columns are dropped.  Matching is case-insensitive, like the schedule loader.
    With ``lenient`` a value that does not convert becomes NULL instead of failing.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cast = F.col(src).try_cast(field.dataType) if lenient else F.col(src).cast(field.dataType)
            cols.append(cast.alias(field.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` conformed to its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = schemas.TABLES.get(name)
    return conform(df, schema) if schema is not None else df


class Sources:
    """The stored input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def vehicle_reports(self) -> DataFrame:
        return self.table("vehicle_reports")

    @property
    def poll_payloads(self) -> DataFrame:
        return self.table("poll_payloads")

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def shapes(self) -> DataFrame:
        return self.table("shapes")

    @property
    def stops(self) -> DataFrame:
        return self.table("stops")

    @property
    def roads(self) -> DataFrame:
        return self.table("roads")

    @property
    def trace_responses(self) -> DataFrame:
        return self.table("trace_responses")
