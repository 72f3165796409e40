"""Several nightly runs over landed payloads, including a stopped run.

The payloads are made up for the test: one level measure with overlapping
deliveries, a revision, a rainfall measure (no station key) and a bad time.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugekit.operators import summaries
from gaugekit.plans import nightly
from gaugekit.sources import bronze, sinks
from gaugekit.sources.schemas import SILVER
from gaugekit.sources.versions import StoredTables
from gaugekit.sources.workspace import new_run_folder

READERS = {"silver": sinks.read_silver, "gold": sinks.read_gold, "quarantine": sinks.read_quarantine}

T0 = dt.datetime(2026, 7, 1)
BASE = "https://hydro.example.org/id/measures/"
LEVEL = BASE + "ab-12-cd-level-i-900-m-qualified"
RAIN = BASE + "ab-12-cd-rainfall-t-900-mm-qualified"
PAYLOAD = (
    "payload_id bigint, ingest_date date, source_file string, fetched_at timestamp, "
    "items array<struct<measure:struct<`@id`:string>, dateTime:string, value:double, quality:string>>"
)


def iso(i):
    return (T0 + dt.timedelta(minutes=15 * i)).strftime("%Y-%m-%dT%H:%M:%SZ")


def item(measure, i, value, quality="Unchecked", text=None):
    return ((measure,), text or iso(i), value, quality)


def payloads(spark):
    d1, d2 = dt.date(2026, 7, 2), dt.date(2026, 7, 3)
    day1 = [item(LEVEL, i, float(i)) for i in range(10)]
    day1[3] = item(LEVEL, 3, None)
    day1.append(item(LEVEL, 0, 0.0, text="10:00:00"))
    day1.append(item(RAIN, 2, 0.2))
    day2 = [item(LEVEL, i, float(i), "Good") for i in range(5, 15)]
    day2[0] = item(LEVEL, 5, 5.5, "Good")
    rows = [
        (1, d1, "readings/ingest_date=2026-07-02/a.json", dt.datetime(2026, 7, 1, 23), day1),
        (2, d2, "readings/ingest_date=2026-07-03/a.json", dt.datetime(2026, 7, 2, 23), day2),
        (3, d2, "readings/ingest_date=2026-07-03/b.json", dt.datetime(2026, 7, 2, 23), []),
        (4, d2, "readings/ingest_date=2026-07-03/c.json", dt.datetime(2026, 7, 2, 23), None),
    ]
    return spark.createDataFrame(rows, PAYLOAD)


@pytest.fixture()
def layout(spark):
    lay = nightly.Layout(new_run_folder(spark, "test-nightly"))
    bronze.land_payloads(payloads(spark), lay.bronze)
    return lay


def silver_rows(spark, lay):
    return sorted(
        (r.date_time, r.value, r.quality, r.is_imputed) for r in sinks.read_silver(lay.tables(spark)).collect()
    )


def test_land_and_scan_round_trip(spark, layout):
    scanned = bronze.scan_payloads(spark, layout.bronze)
    got = {r.payload_id: r.n for r in scanned.select("payload_id", F.size("items").alias("n")).collect()}
    assert got[1] == 12 and got[2] == 10 and got[3] == 0
    assert bronze.partition_dates(spark, layout.bronze) == [dt.date(2026, 7, 2), dt.date(2026, 7, 3)]
    one = bronze.scan_partition(spark, layout.bronze, "")
    assert sorted(r.payload_id for r in one.collect()) == [2, 3, 4]


def test_two_runs_with_a_stop(spark, layout):
    first = nightly.run_nightly(spark, layout, "2026-07-02")
    assert first.run_date == dt.date(2026, 7, 2)
    assert sinks.read_mark(spark, layout.mark) == iso(9)
    rows = dict((t, (v, q, f)) for t, v, q, f in silver_rows(spark, layout))
    assert rows[T0 + dt.timedelta(minutes=45)] == (3.0, "Unchecked", True)

    nightly.refine_step(spark, layout, "2026-07-03")
    assert sinks.read_mark(spark, layout.mark) == iso(9)
    nightly.run_nightly(spark, layout, "2026-07-03")
    rows = dict((t, (v, q, f)) for t, v, q, f in silver_rows(spark, layout))
    assert len(rows) == 15
    assert rows[T0 + dt.timedelta(minutes=75)] == (5.5, "Good", False)
    assert rows[T0 + dt.timedelta(minutes=45)] == (3.0, "Unchecked", True)
    assert sinks.read_mark(spark, layout.mark) == iso(14)

    quarantine = sinks.read_quarantine(layout.tables(spark)).collect()
    assert sorted((r.reason, r.raw_date_time) for r in quarantine) == [
        ("null station", iso(2)),
        ("null time", "10:00:00"),
    ]
    gold = sinks.read_gold(layout.tables(spark))
    want = summaries.daily_summary(sinks.read_silver(layout.tables(spark))).select(*gold.columns).collect()
    assert sorted(gold.collect()) == sorted(want)


def test_backfill_equals_runs_in_order(spark, layout):
    nightly.run_nightly(spark, layout, "2026-07-02")
    nightly.run_nightly(spark, layout, "2026-07-03")
    expected = silver_rows(spark, layout)
    other = nightly.Layout(new_run_folder(spark, "test-backfill"))
    bronze.land_payloads(payloads(spark), other.bronze)
    nightly.backfill(spark, other, dates_per_job=1)
    assert silver_rows(spark, other) == expected
    grouped = nightly.Layout(new_run_folder(spark, "test-backfill-grouped"))
    bronze.land_payloads(payloads(spark), grouped.bronze)
    nightly.backfill(spark, grouped, dates_per_job=31)
    assert silver_rows(spark, grouped) == expected
    assert sinks.read_mark(spark, grouped.mark) == iso(14)


def test_gold_refresh_touches_only_batch_days(spark, layout):
    nightly.run_nightly(spark, layout, "2026-07-02")
    tables = layout.tables(spark)
    nightly.store_silver(spark, layout, sinks.read_silver(tables).unionByName(other_day(spark)))
    gold = summaries.daily_summary(sinks.read_silver(tables))
    before = tables.publish(tables.write_parts("gold", gold, "date"))
    state = nightly.refine_step(spark, layout, "2026-07-03")
    nightly.refresh_gold_days(spark, layout, state.batch_path)
    got = sinks.read_gold(tables)
    want = summaries.daily_summary(sinks.read_silver(tables)).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    after = tables.current()
    for table in ("gold", "silver"):
        assert after.tables[table]["2026-06-01"] == before.tables[table]["2026-06-01"]
        assert after.tables[table]["2026-07-01"] != before.tables[table]["2026-07-01"]


def other_day(spark):
    return spark.createDataFrame([("ab-12-cd", LEVEL, dt.datetime(2026, 6, 1), 1.0, "Good", False)], SILVER)


@pytest.mark.parametrize("stopped_at", range(1, 6))
def test_a_run_that_stops_anywhere_changes_nothing_or_everything(spark, layout, monkeypatch, stopped_at):
    """Stop at the first, second, ... write of a night, then run it again."""
    nightly.run_nightly(spark, layout, "2026-07-02")
    tables, calls = layout.tables(spark), []
    before = {name: sorted(read(tables).collect()) for name, read in READERS.items()}
    whole = nightly.Layout(new_run_folder(spark, "test-unstopped"))
    bronze.land_payloads(payloads(spark), whole.bronze)
    nightly.backfill(spark, whole)
    nightly.publish_step(spark, whole)
    after = {name: sorted(read(whole.tables(spark)).collect()) for name, read in READERS.items()}

    def stop_at(method):
        def run(*args, **kwargs):
            calls.append(1)
            if len(calls) == stopped_at:
                raise RuntimeError("stopped")
            return method(*args, **kwargs)

        return run

    with monkeypatch.context() as patched:
        for name in ("write", "write_parts", "publish"):
            patched.setattr(StoredTables, name, stop_at(getattr(StoredTables, name)))
        with pytest.raises(RuntimeError):
            nightly.run_nightly(spark, layout, "2026-07-03")
    now = {name: sorted(read(tables).collect()) for name, read in READERS.items()}
    assert now == (before if stopped_at <= 3 else {**after, "gold": before["gold"]})
    nightly.run_nightly(spark, layout, "2026-07-03")
    assert {name: sorted(read(tables).collect()) for name, read in READERS.items()} == after


def test_quarantine_of_a_date_is_replaced(spark, layout):
    rejected = nightly.quarantine_rows(nightly.typed_batch(bronze.scan_payloads(spark, layout.bronze)))
    days = [r.ingest_date for r in rejected.select("ingest_date").distinct().collect()]
    tables = layout.tables(spark)
    for _ in range(2):
        tables.publish(sinks.quarantine_dates(tables, rejected, days))
    assert sinks.read_quarantine(tables).count() == 2
    tables.publish(sinks.quarantine_dates(tables, rejected.where(F.lit(False)), days))
    assert sinks.read_quarantine(tables).count() == 0
    assert tables.current().tables["quarantine"] == {}
