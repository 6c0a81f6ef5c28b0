"""Schedule values without the row they name, against Python's own CSV reader."""

import csv
import os
from collections import Counter, defaultdict

import pytest

from buslag.plans import transit
from buslag.sources import schedule


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_a_plain_version(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    d = transit.TransitData(spark, path)
    tables = {name: [r.asDict() for r in df.collect()] for name, df in (("trips", d.trips), ("stops", d.stops))}
    lines = defaultdict(list)
    for r in sorted(d.table("schedule_files").collect(), key=lambda r: r.line_num):
        lines[r.transit_system, r.file_name[:-4]].append(r.line)
    for (system, name), text in lines.items():
        tables.setdefault(name, []).extend({**row, "transit_system": system} for row in csv.DictReader(text))

    def values(place):
        name, column = place.split(".")
        return [(r["transit_system"], r[column]) for r in tables.get(name, []) if r.get(column)]

    want = {}
    for check, places in schedule.REFERENCES.items():
        known = {v for place in places for v in values(place)}
        want |= {(system, check, value): n for (system, value), n in Counter(values(check)).items() if (system, value) not in known}
    got = transit.schedule_audit(spark, path).collect()
    assert len(got) == len(want) > 0 and {tuple(r)[:3]: r.n_rows for r in got} == want


def test_values_are_looked_up_in_their_own_system(spark):
    # Made-up feed of two systems; only the second has route 1, and blanks count.
    files = [("m", "routes.txt", 1, "route_id,agency_id"), ("m", "routes.txt", 2, "2,"), ("n", "routes.txt", 1, "agency_id,route_id"),
             ("n", "routes.txt", 2, "gone,1"), ("m", "calendar_dates.txt", 1, "service_id,date,exception_type"), ("m", "calendar_dates.txt", 2, "w,20260304,1")]
    files = spark.createDataFrame(files, "transit_system string, file_name string, line_num int, line string")
    trips = [("m", "1", "w", "t"), ("m", "1", "w", "t"), ("m", "2 ", None, "u"), ("n", "1", "w", "v"), ("m", None, "w", "x")]
    trips = spark.createDataFrame(trips, "transit_system string, route_id string, service_id string, trip_id string")
    stops = spark.createDataFrame([], "transit_system string, stop_id string")
    got = {tuple(r) for r in schedule.schedule_audit(files, trips, stops).collect()}
    assert got == {("m", "trips.route_id", "1", 2), ("m", "trips.route_id", "2 ", 1), ("n", "trips.service_id", "w", 1), ("n", "routes.agency_id", "gone", 1)}
