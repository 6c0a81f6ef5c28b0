"""Schedule files, shapefiles and malformed feed and matcher input.  All rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from buslag.plans import transit
from buslag.sources import payloads, schedule, steps, traces


def test_schedule_files_bind_by_header(spark):
    lines = ['stop_id,"trip_id",timepoint,arrival_time', '"s ""1"", x",t1,1,25:01:02', "s2,t2,,", "short,row", "s3,t3,0,7:5:00"]
    files = spark.createDataFrame([("a", "stop_times.txt", k + 1, t) for k, t in enumerate(lines)],
                                  "transit_system string, file_name string, line_num int, line string")
    got = {r.trip_id: (r.stop_id, r.arrival_time, r.arrival_time_seconds, r.departure_time) for r in schedule.stop_times(files).collect()}
    assert got == {"t1": ('s "1", x', "25:01:02", 90062, None), "t2": ("s2", None, None, None), "t3": ("s3", "7:5:00", None, None)}


def test_roads_leave_out_deleted_records_and_keep_long_ids(spark, data_root):
    roads = transit.roads_load(spark, os.path.join(data_root, "sf0.01"))
    found = roads.agg(F.count("*").alias("n"), F.max("way_id").alias("top"), F.count_if(F.col("way_id").isNull()).alias("none")).first()
    assert found.n > 0 and found.top > 2 ** 53 and found.none == 0


def test_a_bad_item_spoils_no_other(spark):
    body = '{"BusPositions":[{"VehicleID":"7"}, 5], "BusPositions2":1}'
    polls = spark.sql("select 1L poll_id, timestamp_ntz'2026-03-04 17:00:00' polled_at, 200 status").withColumn("body", F.lit(body))
    assert sorted(str(r.vehicle_id) for r in payloads.positions_parse(polls).collect()) == ["7", "None"]
    assert payloads.payload_rejects(polls).count() == 0


def test_edges_without_indexes_are_dropped(spark):
    body = ('{"shape":"_p~iF~ps|U_ulLnnqC","edges":[{"way_id":1,"begin_shape_index":0,"end_shape_index":1,"names":["x"]},'
            '{"way_id":2,"names":["y"]}]}')
    responses = spark.sql("select 's' shape_id, timestamp_ntz'2026-03-04 17:00:00' requested_at").withColumn("body", F.lit(body))
    assert [r.way_id for r in traces.shape_match_import(responses).collect()] == [1]


def test_very_long_quoted_values_are_read(spark):
    long = "x, " * 10_000
    files = spark.createDataFrame([("a", "agency.txt", 1, "agency_id,agency_name"), ("a", "agency.txt", 2, f'1,"{long}""q"""')],
                                  "transit_system string, file_name string, line_num int, line string")
    assert [r.agency_name for r in schedule.schedule_table(files, "agency").collect()] == [f'{long}"q"']


def test_route_steps_keep_their_piece_and_its_latest_answer(spark):
    def body(name: str) -> str:
        step = f'{{"name":"{name}","distance":1,"geometry":{{"type":"LineString","coordinates":[[0,0],[0,1]]}}}}'
        return f'{{"matchings":[{{"legs":[{{"steps":[{step}]}}]}}]}}'
    rows = [("s", 0, 1, body("old")), ("s", 0, 2, body("new")), ("s", 0, 3, '{"matchings":[]}'), ("s", 1, 1, body("next")), ("s", 2, 1, "{}")]
    responses = spark.createDataFrame(rows, "shape_id string, chunk_num int, t int, body string").withColumn(
        "requested_at", F.timestamp_seconds("t").cast("timestamp_ntz"))
    got = sorted((r.chunk_num, r.leg_num, r.step_num, "new" in r.feature) for r in steps.match_steps_flatten(responses).collect())
    assert got == [(0, 0, 0, True), (1, 0, 0, False)]
