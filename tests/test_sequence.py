"""Gap filling, stuck-sensor runs, gaps and grids, against brute force.

The Spark operators split each series into time buckets; these tests use
very small buckets so that fills, runs and gaps cross bucket edges often,
and compare with a plain sequential implementation. All series are made up
for the test.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gaugekit.operators import sequence
from gaugekit.settings import SeriesSpec

from quarters import QUARTERS

SCHEMA = "station_id string, date_time timestamp, value double, quality string"


def frame(spark, rows):
    return spark.createDataFrame([(s, t, v, "Good") for s, t, v in rows], SCHEMA)


def filled(spark, values, spec=SeriesSpec(), slots=None):
    slots = slots or list(range(len(values)))
    df = frame(spark, [("a", QUARTERS[i], v) for i, v in zip(slots, values)])
    rows = sequence.interpolate_gaps(df, spec).orderBy("date_time").collect()
    return [(r.value, r.is_imputed) for r in rows]


def test_four_missing_are_filled_five_are_not(spark):
    four = filled(spark, [0.0, None, None, None, None, 5.0])
    assert [v for v, _ in four] == pytest.approx([0, 1, 2, 3, 4, 5])
    five = filled(spark, [0.0, None, None, None, None, None, 6.0])
    assert [v for v, _ in five][1:6] == [None] * 5


def test_absent_rows_count_toward_the_gap(spark):
    out = filled(spark, [0.0, None, 4.0], slots=[0, 1, 4])
    assert [v for v, _ in out] == pytest.approx([0.0, 1.0, 4.0]) and len(out) == 3


def test_edges_stay_null(spark):
    out = filled(spark, [None, 1.0, 2.0, None])
    assert out[0] == (None, False) and out[-1] == (None, False)


def alerts_of(spark, values, spec=SeriesSpec()):
    df = frame(spark, [("a", QUARTERS[i], v) for i, v in enumerate(values)])
    return sequence.flatline_alerts(df, spec).orderBy("window_end").collect()


def test_run_lengths(spark):
    assert alerts_of(spark, [1.0] * 23 + [2.0]) == []
    assert len(alerts_of(spark, [3.0] * 36)) == 13
    assert len(alerts_of(spark, [1.0] * 12 + [None] + [1.0] * 12)) == 1
    assert alerts_of(spark, [float("nan")] * 24) == []


# -- brute force -------------------------------------------------------------


def brute_fill(series, reach):
    out = []
    known = [(t, v) for t, v in series if v is not None]
    for t, v in series:
        if v is not None:
            out.append((v, False))
            continue
        before = [k for k in known if k[0] < t]
        after = [k for k in known if k[0] > t]
        if before and after and after[0][0] - before[-1][0] <= reach:
            (t0, v0), (t1, v1) = before[-1], after[0]
            out.append((v0 + (t - t0) / (t1 - t0) * (v1 - v0), True))
        else:
            out.append((None, False))
    return out


def brute_runs(series):
    known = [(t, v) for t, v in series if v is not None]
    runs, cur = [], []
    for t, v in known:
        if cur and not math.isnan(v) and not math.isnan(cur[-1][1]) and v == cur[-1][1]:
            cur.append((t, v))
        else:
            if cur:
                runs.append(cur)
            cur = [(t, v)]
    if cur:
        runs.append(cur)
    return runs


def random_series(seed, stations=12, length=160):
    rng = random.Random(seed)
    rows = []
    for s in range(stations):
        i = 0
        for _ in range(length):
            i += rng.choice([1, 1, 1, 1, 2, 3, 5, 9, 40])
            roll = rng.random()
            value = None if roll < 0.2 else (float("nan") if roll < 0.23 else float(rng.choice([1, 1, 1, 2])))
            rows.append((f"s{s}", QUARTERS[i], value))
    return rows


@pytest.fixture(scope="module")
def random_rows():
    return random_series(7)


def by_station(rows):
    out = {}
    for s, t, v in rows:
        out.setdefault(s, []).append(((t - QUARTERS[0]).total_seconds(), v))
    return {s: sorted(v, key=lambda x: x[0]) for s, v in out.items()}


SMALL = SeriesSpec(bucket_seconds=7200, flatline_length=4)


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, abs_tol=1e-9)


@pytest.mark.parametrize("spec", [SMALL, SeriesSpec(bucket_seconds=3600), SeriesSpec()])
def test_fill_matches_brute_force(spark, random_rows, spec):
    got = sequence.interpolate_gaps(frame(spark, random_rows), spec).collect()
    series = by_station(random_rows)
    want = {}
    for s, pts in series.items():
        for (t, _), res in zip(pts, brute_fill(pts, spec.max_anchor_gap_seconds)):
            want[(s, t)] = res
    assert len(got) == len(want)
    for r in got:
        v, f = want[(r.station_id, (r.date_time - QUARTERS[0]).total_seconds())]
        assert same(r.value, v) and r.is_imputed == f


@pytest.mark.parametrize("spec", [SMALL, SeriesSpec(bucket_seconds=3600, flatline_length=6)])
def test_runs_match_brute_force(spark, random_rows, spec):
    df = frame(spark, random_rows)
    n = spec.flatline_length
    want_alerts, want_episodes = set(), set()
    for s, pts in by_station(random_rows).items():
        for run in brute_runs(pts):
            if len(run) >= n and not math.isnan(run[0][1]):
                want_episodes.add((s, run[0][0], run[-1][0], len(run), len(run) - n + 1))
                want_alerts.update((s, t) for t, _ in run[n - 1:])
    got_alerts = {(r.station_id, (r.window_end - QUARTERS[0]).total_seconds()) for r in sequence.flatline_alerts(df, spec).collect()}
    got_episodes = {
        (r.station_id, (r.run_start - QUARTERS[0]).total_seconds(), (r.run_end - QUARTERS[0]).total_seconds(), r.run_length, r.alert_rows)
        for r in sequence.alert_episodes(df, spec).collect()
    }
    assert got_alerts == want_alerts and len(want_alerts) > 0
    assert got_episodes == want_episodes
    assert sum(e[4] for e in got_episodes) == len(got_alerts)


def test_gaps_match_brute_force(spark, random_rows):
    spec = SeriesSpec(bucket_seconds=7200)
    got = {
        (r.station_id, (r.gap_start - QUARTERS[0]).total_seconds(), r.gap_seconds, r.missing_slots, r.fillable)
        for r in sequence.gap_report(frame(spark, random_rows), spec).collect()
    }
    want = set()
    for s, pts in by_station(random_rows).items():
        known = [t for t, v in pts if v is not None]
        for a, b in zip(known, known[1:]):
            if b - a > 900:
                want.add((s, a, int(b - a), int((b - a) // 900) - 1, b - a <= 4500))
    assert got == want


def test_grid_covers_every_slot(spark, random_rows):
    spec = SeriesSpec(bucket_seconds=7200)
    df = frame(spark, random_rows).withColumn("is_imputed", F.lit(False))
    grid = sequence.regular_grid(df, spec).collect()
    series = by_station(random_rows)
    expected = sum(int((pts[-1][0] - pts[0][0]) // 900) + 1 for pts in series.values())
    assert len(grid) == expected
    assert sum(r.present for r in grid) == len(random_rows)


def test_readings_are_not_sent_to_all_tasks(spark, tmp_path, capsys):
    frame(spark, [("a", t, 1.0) for t in QUARTERS[:30]]).write.parquet(f"{tmp_path}/small")
    sequence.flatline_alerts(spark.read.parquet(f"{tmp_path}/small")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
