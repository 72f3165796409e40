"""Casting, quarantine and the two deduplication policies.

The feed rows below, with their bad times and junk values, are made up for the test.
"""

import datetime as dt


from gaugekit.operators import cleaning

from quarters import QUARTERS

FEED = "station_id string, measure_id string, date_time string, value string"


def test_text_becomes_times_and_numbers(spark):
    rows = [("weir-7", "weir-7-flow", "2025-10-05 06:30", " 18.25 "), ("weir-7", None, "2025-10-05T08:45:00+02:00", "-3e-1"), ("weir-8", None, "5 October", "dry")]
    typed = cleaning.conform_schema(spark.createDataFrame(rows, FEED)).collect()
    assert [(r.date_time, r.value, r.quality) for r in typed] == [(QUARTERS[26], 18.25, None), (QUARTERS[27], -0.3, None), (None, None, None)]


def test_quality_is_carried_unchanged(spark):
    labels = ["Estimated", " good", None]
    feed = spark.createDataFrame([("weir-7", None, "2025-10-05", "0", label) for label in labels], FEED + ", quality string")
    assert [r.quality for r in cleaning.conform_schema(feed).collect()] == labels


def test_split_is_complete_and_keeps_raw_text(spark):
    df = spark.createDataFrame(
        [
            ("s1", "m", "2025-10-05T00:00:00Z", "1.0"),
            (None, "m", "2025-10-05T00:00:00Z", "1.0"),
            ("s1", "m", "10:00:00", "1.0"),
            ("s1", "m", "2025-10-05T00:15:00Z", "n/a"),
            (None, "m", None, None),
        ],
        FEED,
    )
    typed = cleaning.conform_schema(df, keep_raw_time=True)
    valid = cleaning.split_valid(typed).collect()
    bad = cleaning.split_quarantined(typed).collect()
    assert len(valid) + len(bad) == 5
    assert sorted(r.value is None for r in valid) == [False, True]
    reasons = sorted((r.reason, r.raw_date_time) for r in bad)
    assert reasons == [
        ("null station", "2025-10-05T00:00:00Z"),
        ("null station and time", None),
        ("null time", "10:00:00"),
    ]


def _lineage(spark, rows):
    schema = "station_id string, measure_id string, date_time timestamp, value double, quality string, ingest_date date, payload_id bigint, item_pos int"
    return spark.createDataFrame(rows, schema)


def test_policies_differ_on_a_newer_null(spark):
    df = _lineage(
        spark,
        [
            ("a", "m", QUARTERS[0], 1.0, "Unchecked", dt.date(2026, 7, 1), 1, 0),
            ("a", "m", QUARTERS[0], None, "Good", dt.date(2026, 7, 2), 2, 0),
        ],
    )
    assert cleaning.dedup_prefer_value(df).first().value == 1.0
    assert cleaning.dedup_latest_ingest(df).first().value is None


def test_revision_wins_under_latest_ingest(spark):
    df = _lineage(
        spark,
        [
            ("a", "m", QUARTERS[0], 1.0, "Unchecked", dt.date(2026, 7, 1), 1, 0),
            ("a", "m", QUARTERS[0], 1.2, "Good", dt.date(2026, 7, 2), 2, 0),
        ],
    )
    row = cleaning.dedup_latest_ingest(df).first()
    assert (row.value, row.quality) == (1.2, "Good")


def test_provenance_filter(spark):
    df = spark.createDataFrame(
        [("a", QUARTERS[0], 1.0, "Good", False), ("a", QUARTERS[1], 1.0, "Good", True),
         ("a", QUARTERS[2], 1.0, " Good", False), ("a", QUARTERS[3], 1.0, None, False)],
        "station_id string, date_time timestamp, value double, quality string, is_imputed boolean",
    )
    assert [r.date_time for r in cleaning.measured_good(df).collect()] == [QUARTERS[0]]
    assert [r.date_time for r in cleaning.imputed_only(df).collect()] == [QUARTERS[1]]


def test_latest_valid_equals_split_then_dedup(spark):
    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    feed = spark.createDataFrame(
        [
            (1, 0, d1, "a", "m", "2025-10-05T00:00:00Z", "1.0", "Unchecked"),
            (2, 0, d2, "a", "m", "2025-10-05T00:00:00Z", None, "Good"),
            (2, 1, d2, "a", "m", "bad", "3.0", "Good"),
            (3, 0, d2, None, "m", "2025-10-05T00:15:00Z", "4.0", "Good"),
            (3, 1, d1, "b", "m", "2026-07-01 00:15:00", "5.0", None),
            (3, 1, d1, "b", "m", "2026-07-01 00:15:00", "5.0", None),
        ],
        "payload_id bigint, item_pos int, ingest_date date, station_id string, measure_id string, "
        "date_time string, value string, quality string",
    )
    typed = cleaning.conform_schema(feed, keep_raw_time=True)
    cols = cleaning.DEDUP_COLUMNS
    one = sorted(cleaning.latest_valid(typed).select(*cols).collect())
    two = sorted(cleaning.dedup_latest_ingest(cleaning.split_valid(typed)).select(*cols).collect())
    assert one == two and len(one) == 2


def test_latest_valid_with_a_key_that_omits_the_station(spark):
    from gaugekit.settings import SeriesSpec

    d1, d2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    feed = spark.createDataFrame(
        [
            (1, 0, d1, "a", "m", "2025-10-05T00:00:00Z", "1.0", "Unchecked"),
            (2, 0, d2, None, "m", "2025-10-05T00:00:00Z", "2.0", "Good"),
        ],
        "payload_id bigint, item_pos int, ingest_date date, station_id string, measure_id string, "
        "date_time string, value string, quality string",
    )
    typed = cleaning.conform_schema(feed)
    rows = cleaning.latest_valid(typed, SeriesSpec(key=("measure_id",))).collect()
    assert [(r.station_id, r.value) for r in rows] == [("a", 1.0)]
