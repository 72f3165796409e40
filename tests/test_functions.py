"""Strict parsers, text cleaning, quality codes and station keys.

The texts and URLs below, malformed ones included, are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from gaugekit.functions import clean, encode_quality, parse_decimal, parse_instant, station_from_measure

UTC = dt.timezone.utc


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_instants_follow_iso_strictly(spark):
    got = one_col(
        spark,
        [
            "2025-02-28T00:15:00Z",
            "2025-02-28 00:15:00",
            "2025-02-28T00:15:00+01:00",
            "2025-02-28T00:15Z",
            "2025-02-28",
            "\t2025-02-28T00:15:00Z  ",
            "2025-02-28T00:15:00.250Z",
            "20250228T001500Z",
            "00:15:00",
            "10:00:00",
            "2025-02-30T00:15:00Z",
            "2025-02-28T24:00:00Z",
            "2024",
            "2025-2-28",
            "28/02/2025",
            None,
        ],
        parse_instant,
    )
    assert got[:7] == [
        dt.datetime(2025, 2, 28, 0, 15),
        dt.datetime(2025, 2, 28, 0, 15),
        dt.datetime(2025, 2, 27, 23, 15),
        dt.datetime(2025, 2, 28, 0, 15),
        dt.datetime(2025, 2, 28, 0, 0),
        dt.datetime(2025, 2, 28, 0, 15),
        dt.datetime(2025, 2, 28, 0, 15, 0, 250000),
    ]
    assert got[7:] == [None] * 9


def test_instants_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-02-28 00:15:00",)], "x string")
        micros = df.select(F.unix_micros(parse_instant(F.col("x")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 2, 28, 0, 15, tzinfo=UTC).timestamp()) * 1_000_000


def test_values_are_finite_plain_decimals(spark):
    got = one_col(
        spark,
        ["1.5", " 0.412 ", "\t2.05", "1.2E-1", "-9999", "+3", ".5", "5.",
         "0,37", "NaN", "n/a", "---", "", "1e999", "inf", None],
        parse_decimal,
    )
    assert got == [1.5, 0.412, 2.05, 0.12, -9999.0, 3.0, 0.5, 5.0] + [None] * 8


def test_numeric_values_drop_nan(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(parse_decimal(F.col("x"), "double")).collect()] == [1.5, None, None]


def test_clean_strips_unicode_space_and_defaults(spark):
    got = one_col(spark, ["  a b\t", " x　", None, "\n"], lambda c: clean(c, "d"))
    assert got == ["a b", "x", "d", ""]


def test_quality_codes_ignore_case_and_space(spark):
    got = one_col(spark, ["Unchecked", " checked ", "CHECKED", "Good", "Estimated", "Suspect", None], encode_quality)
    assert got == [0, 1, 1, -1, -1, -1, -1]


def test_station_key_keeps_hyphens(spark):
    base = "https://hydro.example.org/id/measures/"
    got = one_col(
        spark,
        [
            base + "ab-12-cd-level-i-900-m",
            base + "68d7a2ce-8eba-591c-flow-i-900-m3_s-qualified",
            base + "E1005-level-downstage-i-900-mASD",
            base + "73107157-f961-ea45-rainfall-t-900-mm-qualified",
            "no-measures-here-level",
            None,
        ],
        station_from_measure,
    )
    assert got == ["ab-12-cd", "68d7a2ce-8eba-591c", "E1005", None, None, None]
