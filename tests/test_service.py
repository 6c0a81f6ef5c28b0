"""Due, run and missed trips and riders' waits on made-up timetables."""

import datetime as dt

from buslag.operators import service

DAY = dt.date(2026, 3, 4)  # a Wednesday


def test_services_of_a_day(spark):
    weekly = [("m", "week", "1", "20260101", "20260601"), ("m", "cut", "1", "20260101", "20260601"), ("m", "old", "1", "20250101", "20260303"),
              ("m", "last", "1", "20250101", "20260304"), ("m", "sunday", "0", "20260101", "20260601"), ("n", "cut", "1", "20260101", "20260601")]
    dates = [("m", "cut", "20260304", "2"), ("m", "extra", "20260304", "1"), ("m", "other", "20260305", "1"), ("m", "sunday", "20260304", "1")]
    got = service.running_services(
        spark.createDataFrame(weekly, "transit_system string, service_id string, wednesday string, start_date string, end_date string"),
        spark.createDataFrame(dates, "transit_system string, service_id string, date string, exception_type string"), DAY)
    assert {tuple(r) for r in got.collect()} == {("m", "week"), ("m", "last"), ("m", "extra"), ("m", "sunday"), ("n", "cut")}


def test_delivery_by_route_and_hour(spark):
    due = spark.createDataFrame([(k,) for k in range(1, 7)], "scheduled_trip_id long")
    trips = spark.createDataFrame([(k, "m", f"t{k}", "r") for k in range(1, 8)], "scheduled_trip_id long, transit_system string, trip_id string, route_id string")
    departures = [("t1", 36000), ("t1", 40000), ("t2", 36001), ("t3", 23400), ("t4", 24000), ("t4", None), ("t5", None), ("t7", 24000)]
    times = spark.createDataFrame([("m", *x) for x in departures], "transit_system string, trip_id string, departure_time_seconds long")
    reports = spark.createDataFrame([(1,), (1,), (4,), (None,), (99,)], "scheduled_trip_id long")
    delivery = service.trip_delivery(due, trips, times, reports)
    got = sorted(tuple(r) for r in service.service_delivered(delivery).collect())
    assert got == [("m", "r", 6, 2, 1, 1, 0.5), ("m", "r", 10, 1, 1, 0, 1.0)]
    assert [r.scheduled_trip_id for r in service.missed_trips(delivery).collect()] == [3]


def test_waits_from_planned_and_actual_gaps(spark):
    trips = spark.createDataFrame([(k, "m", "r", None) for k in range(1, 5)], "scheduled_trip_id long, transit_system string, route_id string, direction_id int")
    clock = lambda s: dt.datetime(2026, 3, 4) + dt.timedelta(seconds=s)
    seen = [(1, "a", clock(30000)), (2, "a", clock(30000)), (3, "a", clock(30600)), (4, "a", None), (4, "a", clock(36001)),
            (1, "b", clock(30000)), (2, "b", clock(30000)), (1, "c", clock(30000))]
    planned = [(k, stop, 30000 + 300 * k) for k in range(1, 5) for stop in "abc"]
    due = spark.createDataFrame([(1,), (2,), (3,)], "scheduled_trip_id long")
    got = service.excess_wait(spark.createDataFrame(seen, "scheduled_trip_id long, stop_id string, arrived_at timestamp_ntz"),
                              spark.createDataFrame(planned, "scheduled_trip_id long, stop_id string, arrival_time_seconds long"), due, trips, DAY)
    # Stop a: gaps 0 and 600, so 600^2 / 1200; stop b's only gap is 0; stop c has one arrival.
    assert {tuple(r) for r in got.collect()} == {("m", "r", None, "a", "am", 3, 300.0, 150.0, 150.0), ("m", "r", None, "b", "am", 2, None, 150.0, None)}
