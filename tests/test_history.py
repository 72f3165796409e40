"""Published versions, long records and request plans against simple replays. All readings are made up."""

import datetime as dt
import random
from dataclasses import replace

from gaugekit.operators import history, incremental
from gaugekit.settings import DEFAULT_SPEC

from quarters import QUARTERS

VALID = "payload_id bigint, item_pos int, ingest_date date, station_id string, measure_id string, date_time timestamp, value double, quality string"
SILVER = "station_id string, measure_id string, date_time timestamp, value double, quality string, is_imputed boolean"
FIRST_NIGHT = dt.date(2025, 11, 1)


def deliveries(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        night = FIRST_NIGHT + dt.timedelta(days=rng.randrange(8))
        at = dt.datetime(2025, 10, 30, rng.randrange(6))
        rows.append((rng.randrange(50), i, night, "s", rng.choice(("a", "b", None)), at, rng.choice((None, 1.0, 2.0)), rng.choice((None, "Good", "good"))))
    return rows + rows[:50]


def test_any_past_night_can_be_read_back(spark):
    rows = deliveries(1)
    versions = history.reading_versions(spark.createDataFrame(rows, VALID)).persist()
    known = {}
    for night in (FIRST_NIGHT + dt.timedelta(days=n) for n in range(-1, 9)):
        # Within a night the best delivery comes last: with a value, then from the later payload and place.
        for r in sorted((r for r in rows if r[2] == night and r[4]), key=lambda r: (r[6] is not None, r[0], r[1])):
            known[r[4], r[5]] = r[6:]
        read = {(r.measure_id, r.date_time): (r.value, r.quality) for r in history.as_known_on(versions, night).collect()}
        assert read == known
    for r in versions.where("version > 1").collect():
        (before,) = versions.where((versions.measure_id == r.measure_id) & (versions.date_time == r.date_time) & (versions.version == r.version - 1)).collect()
        assert before.valid_to == r.valid_from and (before.value, before.quality) != (r.value, r.quality)
    versions.unpersist()


def test_level_and_flow_stay_apart(spark):
    at, night = dt.datetime(2025, 10, 30), FIRST_NIGHT
    measures = ["x-level-i-900", "x-flow-i-900", "x-level-downstage-i-900", None]
    rows = [(1, i, night, "x", m, at, float(i), "Good") for i, m in enumerate(measures)]
    rows += [(2, 0, night + dt.timedelta(days=1), "x", measures[1], at, None, "Suspect")]
    assert [tuple(r) for r in history.level_and_flow(spark.createDataFrame(rows, VALID)).collect()] == [("x", at, 0.0, "Good", None, "Suspect")]


def test_a_peak_revised_to_suspect_no_longer_counts(spark):
    times = [dt.datetime(2024, 12, 31, 23, 45), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2025, 1, 1)]
    rows = [(1, i, FIRST_NIGHT, "x", "m", at, value, "Good") for i, (at, value) in enumerate(zip(times, (9.0, 5.0, 5.0, 1.0), strict=True))]
    rows += [(2, 0, FIRST_NIGHT + dt.timedelta(days=1), "x", "m", times[0], 9.0, "Suspect")]
    found = {r.year: (r.peak_value, r.peak_time, r.good_readings, r.completeness) for r in history.annual_maxima(spark.createDataFrame(rows, VALID)).collect()}
    assert found == {2024: (5.0, times[1], 2, 2 / (96 * 366)), 2025: (1.0, times[3], 1, 1 / (96 * 365))}


def stored(measure, n):
    return [("s", measure, at, 1.0, "Good", False) for at in QUARTERS[:n]]


def test_no_reading_falls_between_two_requests(spark):
    silver = spark.createDataFrame(stored("current", 8641) + stored("lagging", 10), SILVER)
    spec = replace(DEFAULT_SPEC, fetch_cap=960)
    plan = incremental.request_plan(spark.createDataFrame([("current",), ("lagging",), ("new",), ("new",)], "measure_url string"), silver, spec).collect()
    asked = {m: [r.since_date for r in sorted(plan, key=lambda r: r.request_no) if r.measure_url == m] for m in ("current", "lagging", "new")}
    newest = dt.date(2026, 1, 3)
    assert asked["current"][0] == newest - dt.timedelta(days=35) and asked["lagging"][0] == dt.date(2025, 8, 31) and asked["new"][0] == dt.date(2025, 10, 5)
    for dates in asked.values():
        assert all((b - a).days * 96 <= spec.fetch_cap for a, b in zip(dates, dates[1:])) and 0 <= (newest - dates[-1]).days < 10
    assert {r.last_loaded for r in plan if r.measure_url == "new"} == {None}
    assert incremental.request_plan(spark.createDataFrame([("new",)], "measure_url string"), silver.limit(0), spec).collect() == []


def test_the_last_returned_reading_is_found_in_its_day(spark):
    silver = spark.createDataFrame(stored("long", 300) + stored("exact", 192) + stored("short", 5), SILVER)
    for cap in (1, 96, 97, 192, 250):
        spec = replace(DEFAULT_SPEC, fetch_cap=cap)
        found = {r.measure_id: (r.rows_returned, r.last_returned_time) for r in incremental.lookback_readings(silver, dt.date(2025, 1, 1), spec).collect()}
        sizes = {"long": min(cap, 300), "exact": min(cap, 192), "short": min(cap, 5)}
        assert found == {m: (n, QUARTERS[n - 1]) for m, n in sizes.items()}
