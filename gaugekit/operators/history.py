"""Readings as they were published over time, and the long records built from them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.functions import utc_date
from gaugekit.operators.cleaning import dedup_latest_ingest
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec

BY_MEASURE = replace(DEFAULT_SPEC, key=("measure_id",))

#: Text in a measure's id that tells which series of its station it is.
SERIES = {"level": "-level-i-", "flow": "-flow-i-"}


def reading_versions(valid: DataFrame) -> DataFrame:
    """Every state that a measure's reading was published in, with the nights it was valid for.

    A night's state is the value and quality of the delivery that wins on that ingest date. A state
    equal to the one before it adds nothing; one that returns later is a new version. ``valid_to`` is
    the night that brought the next version, null for the current one.

    Rows are dealt out once, by measure and time; both the nights' winners and the changes between
    them are found there, so no task holds more than one reading's deliveries at a time.
    """
    reading = ["measure_id", "date_time"]
    known = valid.where(F.col("measure_id").isNotNull())
    nightly = dedup_latest_ingest(known, replace(BY_MEASURE, key=("measure_id", "ingest_date")), deal_by=reading)
    over_time = Window.partitionBy(*reading).orderBy("ingest_date")
    state = F.struct("value", "quality")
    changed = nightly.withColumn("_before", F.lag(state).over(over_time)).where(
        F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")) | ~F.col("_before.quality").eqNullSafe(F.col("quality"))
    )
    return changed.select(
        *reading,
        F.row_number().over(over_time).alias("version"),
        "value",
        "quality",
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(over_time).alias("valid_to"),
    )


def as_known_on(versions: DataFrame, night: dt.date) -> DataFrame:
    """The readings as last published by the end of a night, each measure and time once."""
    day = F.lit(night)
    known = versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    return known.select("measure_id", "date_time", "value", "quality")


def level_and_flow(valid: DataFrame) -> DataFrame:
    """A station's level and flow side by side, each from its own newest delivery.

    A time that only one series has gets nulls for the other. Other series, such as downstream levels
    and rainfall, take no part.
    """
    series = F.coalesce(*(F.when(F.col("measure_id").contains(part), F.lit(name)) for name, part in SERIES.items()))
    known = valid.withColumn("series", series).where(F.col("series").isNotNull())
    newest = dedup_latest_ingest(known, replace(DEFAULT_SPEC, key=("station_id", "series")))
    columns = [(name, column, label) for name in SERIES for column, label in (("value", name), ("quality", f"{name}_quality"))]
    return newest.groupBy("station_id", "date_time").agg(*(F.max(F.when(F.col("series") == name, F.col(column))).alias(label) for name, column, label in columns))


def annual_maxima(valid: DataFrame, spec: SeriesSpec = BY_MEASURE) -> DataFrame:
    """Each measure's highest checked reading of each UTC year and how complete the record behind it is.

    Only the newest delivery of a reading counts, and only if it is of quality "Good", so a peak that
    was later called suspect is gone. Of equal peaks the earliest is given.
    """
    newest = dedup_latest_ingest(valid.where(F.col("measure_id").isNotNull()), spec)
    good = newest.where((F.col("quality") == "Good") & F.col("value").isNotNull())
    peak = F.max(F.struct(F.col("value"), (-F.unix_micros("date_time")).alias("before")))
    by_year = good.groupBy("measure_id", F.year(utc_date(F.col("date_time"))).alias("year")).agg(peak.alias("peak"), F.count(F.lit(1)).alias("good_readings"))
    days = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1)))
    return by_year.select(
        "measure_id",
        "year",
        F.col("peak.value").alias("peak_value"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_time"),
        "good_readings",
        (F.col("good_readings") / (days * spec.readings_per_day)).alias("completeness"),
    )
