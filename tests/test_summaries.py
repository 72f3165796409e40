"""Daily summaries, completeness rounding and run-log outcomes.

The readings and run-log rows below are made up for the test.
"""

import datetime as dt

import pytest

from gaugekit.operators import runs, summaries

T0 = dt.datetime(2026, 7, 1)
SCHEMA = "station_id string, date_time timestamp, value double, is_imputed boolean"


def day_rows(station, n, day=0, imputed=0, nulls=0):
    base = T0 + dt.timedelta(days=day)
    rows = [(station, base + dt.timedelta(minutes=15 * i), float(i), i < imputed) for i in range(n)]
    rows += [(station, base + dt.timedelta(minutes=15 * (n + i)), None, False) for i in range(nulls)]
    return rows


def test_completeness_rounds_half_up(spark):
    rows = day_rows("a", 96) + day_rows("b", 95) + day_rows("c", 94) + day_rows("d", 6)
    out = {r.station_id: r.completeness for r in summaries.daily_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"a": 1.0, "b": 0.99, "c": 0.979, "d": 0.063}


def test_daily_statistics_skip_nulls(spark):
    rows = day_rows("a", 4, imputed=1, nulls=2) + [("z", T0, None, False)]
    got = {r.station_id: r for r in summaries.daily_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = got["a"]
    assert (a.min_value, a.max_value, a.mean_value, a.reading_count, a.imputed_count) == (0.0, 3.0, 1.5, 4, 1)
    z = got["z"]
    assert (z.min_value, z.mean_value, z.reading_count, z.completeness) == (None, None, 0, 0.0)


def test_measured_completeness_excludes_imputed(spark):
    rows = day_rows("a", 96, imputed=10)
    out = summaries.daily_completeness(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out.measured_count, out.completeness) == (86, 0.896)


def test_coverage_over_span(spark):
    rows = day_rows("a", 10) + [("a", T0 + dt.timedelta(minutes=15 * 19), 1.0, False)]
    out = summaries.station_coverage(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out.expected, out.readings, out.coverage) == (20, 11, 0.55)


def test_quantiles_pick_values_near_the_rank(spark):
    rows = day_rows("a", 96)
    out = summaries.approx_daily_quantiles(spark.createDataFrame(rows, SCHEMA)).first()
    assert out.n == 96 and abs(out.p50 - 47.0) <= 1 and abs(out.p95 - 91.0) <= 1


def test_run_outcomes(spark):
    rows = [
        (1, "2026-07-01", dt.datetime(2026, 7, 1, 0, 5), "failed", None),
        (2, "", dt.datetime(2026, 7, 1, 9, 0), "succeeded", None),
        (3, None, dt.datetime(2026, 7, 2, 0, 5), "succeeded", "2026-07-01T23:45:00Z"),
        (4, "2026-07-03", dt.datetime(2026, 7, 3, 0, 5), "failed", None),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, run_date string, triggered_at timestamp, outcome string, mark_read string")
    got = {r.run_date: (r.attempts, r.failures, r.final_outcome, r.recovered) for r in runs.run_outcomes(df).collect()}
    assert got == {
        dt.date(2026, 7, 1): (2, 1, "succeeded", True),
        dt.date(2026, 7, 2): (1, 0, "succeeded", False),
        dt.date(2026, 7, 3): (1, 1, "failed", False),
    }


def test_silver_expectations_always_list_every_rule(spark):
    rows = [
        ("a", T0, 1.0, "Good", False),
        ("a", T0, 1.0, "Good", False),
        ("a", T0 + dt.timedelta(minutes=7), None, "odd", True),
    ]
    df = spark.createDataFrame(rows, "station_id string, date_time timestamp, value double, quality string, is_imputed boolean")
    got = {r.rule: r.violations for r in summaries.silver_expectations(df).collect()}
    assert got == {"null_key": 0, "duplicate_key": 1, "imputed_without_value": 1, "unknown_quality": 1, "off_grid": 1}


@pytest.mark.parametrize("lag,beyond", [(35, False), (36, True)])
def test_lag_profile_flags_the_lookback(spark, lag, beyond):
    t = dt.datetime(2026, 1, 1, 12)
    df = spark.createDataFrame(
        [("a", t, dt.date(2026, 1, 1) + dt.timedelta(days=lag), 1, 0)],
        "station_id string, date_time timestamp, ingest_date date, payload_id bigint, item_pos int",
    )
    row = summaries.ingest_lag_profile(df).first()
    assert (row.lag_days, row.beyond_lookback) == (lag, beyond)
