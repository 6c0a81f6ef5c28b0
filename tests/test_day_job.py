"""The day's job: the same tables in one run, in several deliveries and after being stopped."""

import os
import tempfile

import compare
from buslag.operators import delay, matching
from buslag.plans import jobs, transit


def rows(spark, out, table):
    return values(spark.read.parquet(os.path.join(out, table)))


def values(df):
    return sorted(map(str, compare.rows_of_spark(df.select(*sorted(df.columns)))[1]))


def test_day_job_in_deliveries_equals_one_run(spark, data_root):
    d = transit.TransitData(spark, os.path.join(data_root, "sf0.001"))
    build = lambda reports, polls, out: jobs.delay_day_job(spark, reports, polls, d.trips, d.shapes, d.trace_responses, d.roads, out)
    whole, parts = tempfile.mkdtemp(prefix="day-a-"), tempfile.mkdtemp(prefix="day-b-")
    ranked = build(d.vehicle_reports, d.poll_payloads, whole)

    matched = matching.match_runs(d.all_pings, d.reduced_trips, d.edges, d.shape_lengths)
    want = delay.peak_way_hotspots(matched, d.roads)
    assert values(ranked) == values(want)
    stored = spark.read.parquet(os.path.join(whole, "day_matched")).where("run_id IS NOT NULL").select(matched.columns)
    assert values(stored) == values(matched)

    # Odd polls first, so every run gains pings; the second delivery is stopped once its pings are stored.
    build(d.vehicle_reports.where("poll_id % 2 = 1"), d.poll_payloads.where("poll_id % 2 = 1"), parts)
    rest = d.vehicle_reports.where("poll_id % 2 = 0"), d.poll_payloads.where("poll_id % 2 = 0")
    jobs.position_ingest_job(spark, rest[0], parts)
    build(*rest, parts)
    for table in ("day_matched", "runs", "report_quarantine", "payload_rejects", "peak_way_hotspots"):
        assert rows(spark, parts, table) == rows(spark, whole, table), table
