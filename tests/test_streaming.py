"""Streams stop and restart from their checkpoints without changing results.

The payloads are made up for the test.
"""

import datetime as dt
import random
from dataclasses import replace

from pyspark.sql import functions as F

from gaugekit.operators import cleaning, sequence
from gaugekit.plans import nightly
from gaugekit.settings import DEFAULT_SPEC
from gaugekit.sources import bronze, sinks
from gaugekit.sources.versions import StoredTables
from gaugekit.sources.workspace import new_run_folder
from gaugekit.streaming import feed as feed_streams
from gaugekit.streaming import refine as refine_stream

from quarters import QUARTERS
from test_nightly import payloads, silver_rows

FEED = (
    "payload_id bigint, item_pos int, ingest_date date, station_id string, measure_id string, "
    "date_time string, value string, quality string"
)


def test_refine_stream_restart_equals_backfill(spark):
    all_payloads = payloads(spark)
    expected = nightly.Layout(new_run_folder(spark, "test-stream-expected"))
    bronze.land_payloads(all_payloads, expected.bronze)
    nightly.backfill(spark, expected)

    lay = nightly.Layout(new_run_folder(spark, "test-stream"))
    checkpoint = lay.root + "/_checkpoints/refine"
    bronze.land_payloads(all_payloads.where(F.col("ingest_date") == dt.date(2026, 7, 2)), lay.bronze)
    refine_stream.run_refine_stream(spark, lay, checkpoint)
    first = silver_rows(spark, lay)
    bronze.land_payloads(all_payloads.where(F.col("ingest_date") == dt.date(2026, 7, 3)), lay.bronze)
    refine_stream.run_refine_stream(spark, lay, checkpoint)
    refine_stream.run_refine_stream(spark, lay, checkpoint)
    assert len(first) == 10
    assert silver_rows(spark, lay) == silver_rows(spark, expected)
    assert sinks.read_mark(spark, lay.mark) == "2026-07-01T03:30:00Z"


def feed_rows(day, values, start=0, payload=1):
    t0 = dt.datetime(2026, 7, 1)
    return [
        (payload, i, day, "a", "m", (t0 + dt.timedelta(minutes=15 * (start + i))).strftime("%Y-%m-%dT%H:%M:%SZ"),
         None if v is None else str(v), "Unchecked")
        for i, v in enumerate(values)
    ]


def test_stream_alerts_follow_revisions(spark):
    root = new_run_folder(spark, "test-stream-alerts")
    landing = root + "/landing"
    d1, d2 = dt.date(2026, 7, 2), dt.date(2026, 7, 3)
    bronze.land_feed(spark.createDataFrame(feed_rows(d1, [1.0] * 30), FEED), landing)
    assert feed_streams.run_flatline_stream(spark, landing, root).count() == 7
    revision = feed_rows(d2, [2.0], start=10, payload=2)
    bronze.land_feed(spark.createDataFrame(revision, FEED), landing)
    assert feed_streams.run_flatline_stream(spark, landing, root).count() == 0


def test_daily_counts_update_earlier_days(spark):
    root = new_run_folder(spark, "test-stream-counts")
    landing = root + "/landing"
    d1, late = dt.date(2026, 7, 2), dt.date(2026, 8, 20)
    bronze.land_feed(spark.createDataFrame(feed_rows(d1, [1.0] * 3) + [(9, 0, d1, "a", "m", "bad", "1", None)], FEED), landing)
    feed_streams.run_daily_counts_stream(spark, landing, root)
    bronze.land_feed(spark.createDataFrame(feed_rows(late, [1.0] * 2, payload=2), FEED), landing)
    table = feed_streams.run_daily_counts_stream(spark, landing, root)
    got = {r.date: (r.rows, r.late_rows) for r in table.collect()}
    assert got == {dt.date(2026, 7, 1): (5, 2), None: (1, 0)}


def test_updated_alerts_equal_a_full_recomputation(spark):
    """Batches of late, revised and withdrawn readings; some days have few readings, so runs span several."""
    rng = random.Random(4)
    spec = replace(DEFAULT_SPEC, flatline_length=5)
    tables = StoredTables(spark, new_run_folder(spark, "test-alert-updates"))
    everything, counts = None, set()
    for batch in range(7):
        rows = []
        for i in range(60 if batch else 400):
            at = rng.choice(QUARTERS[:: rng.choice((7, 40))][:150])
            value = rng.choice((1.0, 1.0, 1.0, 1.0, 1.0, 2.0, None))
            rows.append((rng.choice("ab"), "m", at, value, "Good", batch, i, dt.date(2026, 2, 1 + batch)))
        new = spark.createDataFrame(rows, feed_streams.RESOLVED)
        everything = new if everything is None else everything.unionByName(new)
        feed_streams.update_alerts(tables, new, f"{tables.root}/staging-{batch}", spec)
        want = sequence.flatline_alerts(cleaning.dedup_latest_ingest(everything, spec), spec).select(*feed_streams.ALERTS.names)
        got = tables.read("alerts", feed_streams.ALERTS).collect()
        assert sorted(got) == sorted(want.collect())
        counts.add(len(got))
    assert len(counts) > 3


def test_only_days_near_a_change_are_looked_at_again(spark):
    days = [dt.date(2026, 1, d) for d in range(1, 11)]
    counts = spark.createDataFrame([("s", d, 0 if d.day == 6 else 12) for d in days] + [("t", days[4], 5)], feed_streams.DAY_COUNTS)
    reach = sequence.alert_reach(counts, spark.createDataFrame([("s", days[4])], "station_id string, day date")).collect()
    assert {r.station_id for r in reach} == {"s"}
    assert {r.day.day for r in reach if r.affected} == {5, 6, 7, 8} and {r.day.day for r in reach} == {3, 4, 5, 6, 7, 8}
