"""Upserts, replay, marks and the re-fetch window.

The stored and batch readings below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from gaugekit.operators import incremental

from quarters import QUARTERS

SILVER = "station_id string, measure_id string, date_time timestamp, value double, quality string, is_imputed boolean"


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame(
        [("a", "m", QUARTERS[0], 1.0, "Unchecked", False), ("a", "m", QUARTERS[1], 2.0, "Good", False)], SILVER
    )
    batch = spark.createDataFrame(
        [("a", "m", QUARTERS[0], None, "Unchecked", False), ("a", "m", QUARTERS[2], 3.0, "Good", False)], SILVER
    )
    once = incremental.upsert(target, batch)
    got = {r.date_time: r.value for r in once.collect()}
    assert got == {QUARTERS[0]: None, QUARTERS[1]: 2.0, QUARTERS[2]: 3.0}
    twice = incremental.upsert(once, batch)
    cmp = incremental.compare_replay(once, twice).first()
    assert (cmp.rows_after_first, cmp.rows_after_second, cmp.rows_differing) == (3, 3, 0)


def test_watermark_from_data_and_empty(spark):
    df = spark.createDataFrame([("a", "m", dt.datetime(2026, 3, 31, 23, 45), 1.0, "Good", False)], SILVER)
    assert incremental.watermark(df).first().last_loaded == "2026-03-31T23:45:00Z"
    assert incremental.watermark(spark.createDataFrame([], SILVER)).count() == 0


def test_lookback_bound_is_inclusive_date(spark):
    runs = spark.createDataFrame(
        [(1, "2026-07-10T13:00:00Z"), (2, None), (3, "soon")], "run_id bigint, mark_read string"
    )
    got = {r.run_id: r.since_date for r in incremental.lookback_window(runs).collect()}
    assert got == {1: dt.date(2026, 6, 5), 2: None, 3: None}


def test_lookback_readings_flag_the_cap(spark):
    from gaugekit.settings import SeriesSpec

    spec = SeriesSpec(fetch_cap=3)
    rows = [("a", "m1", QUARTERS[i], 1.0, "Good", False) for i in range(5)] + [("a", "m2", QUARTERS[0], 1.0, "Good", False)]
    df = spark.createDataFrame(rows, SILVER)
    got = {r.measure_id: r for r in incremental.lookback_readings(df, F.lit(QUARTERS[0].date()), spec).collect()}
    m1 = got["m1"]
    assert (m1.rows_in_window, m1.rows_returned, m1.truncated, m1.last_returned_time) == (5, 3, True, QUARTERS[2])
    assert got["m2"].truncated is False


def test_no_alert_gives_no_context(spark):
    from gaugekit.operators import sequence
    from gaugekit.plans.silver import context_of, earliest_alert_of

    silver = spark.createDataFrame([("a", "m", QUARTERS[i], float(i), "Good", False) for i in range(30)], SILVER)
    alerts = sequence.flatline_alerts(silver)
    assert alerts.count() == 0
    assert context_of(silver, earliest_alert_of(alerts)).count() == 0


def test_context_is_seven_hours_of_the_alerting_station(spark):
    from gaugekit.operators import sequence
    from gaugekit.plans.silver import context_of, earliest_alert_of

    rows = [("a", "m", QUARTERS[i], 5.0, "Good", False) for i in range(40)]
    rows += [("b", "m", QUARTERS[i], float(i), "Good", False) for i in range(40)]
    silver = spark.createDataFrame(rows, SILVER)
    earliest = earliest_alert_of(sequence.flatline_alerts(silver)).first()
    assert (earliest.station_id, earliest.window_end) == ("a", QUARTERS[23])
    ctx = context_of(silver, earliest_alert_of(sequence.flatline_alerts(silver))).collect()
    assert {r.station_id for r in ctx} == {"a"}
    assert sorted(r.date_time for r in ctx) == [QUARTERS[i] for i in range(23 - 28, 24) if i >= 0]


def test_empty_silver_leaves_the_mark(spark):
    from gaugekit.plans import nightly
    from gaugekit.sources import sinks
    from gaugekit.sources.workspace import new_run_folder

    layout = nightly.Layout(new_run_folder(spark, "test-empty-mark"))
    sinks.write_mark(spark, layout.mark, "2025-10-05T00:00:00Z")
    nightly.store_silver(spark, layout, spark.createDataFrame([], SILVER))
    nightly.publish_step(spark, layout)
    assert sinks.read_mark(spark, layout.mark) == "2025-10-05T00:00:00Z"
