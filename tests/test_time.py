"""Wall-clock differences do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from buslag.functions.time import seconds_between, wall_clock_hour


def test_difference_across_a_clock_change_is_wall_clock(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1, 59), dt.datetime(2026, 3, 8, 3, 1, 0, 500000))],
                                   "a timestamp_ntz, b timestamp_ntz")
        got = df.select(seconds_between(F.col("a"), F.col("b")).alias("s"),
                        seconds_between(F.col("b"), F.col("a")).alias("r")).first()
        assert (got.s, got.r) == (3720.5, -3720.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_bucket_is_wall_clock(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 11, 1, 1, 30, 5),)], "a timestamp_ntz")
        assert df.select(wall_clock_hour(F.col("a")).alias("h")).first().h == dt.datetime(2026, 11, 1, 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
