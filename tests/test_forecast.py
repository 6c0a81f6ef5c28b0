"""The deviation forecast looks only back, and does better than the present deviation."""

import os
from collections import defaultdict

from buslag.operators import forecast
from buslag.plans.transit import TransitData
from buslag.schemas import PING_KEY

NOON = "2026-03-04 12:00:00"


def test_forecasts_beat_the_present_deviation_and_ignore_later_pings(spark, data_root):
    pings = TransitData(spark, os.path.join(data_root, "sf0.01")).all_pings
    rows = {tuple(r[k] for k in PING_KEY): r for r in forecast.deviation_forecast(pings, NOON).collect()}
    known = [r for r in rows.values() if r.actual is not None]
    error = lambda c: sum(abs(r[c] - r.actual) for r in known) / len(known)
    assert error("forecast") < 0.95 * error("deviation") and all(r.forecast is not None for r in rows.values())
    early = forecast.deviation_forecast(pings.where("datetime <= '2026-03-04 17:00:00'"), NOON).collect()
    assert early and all(r.forecast == rows[tuple(r[k] for k in PING_KEY)].forecast for r in early)

    runs = defaultdict(list)
    for r in pings.where("deviation IS NOT NULL").collect():
        runs[r.scheduled_trip_id, r.trip_start_time, r.vehicle_id].append((r.datetime, r.deviation))
    for key, row in rows.items():
        later = [x for x in sorted(runs[key[:3]]) if (x[0] - row.datetime).total_seconds() >= 600]
        assert row.actual == (later[0][1] if later else None)
