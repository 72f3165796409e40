"""Typing, validation, deduplication and provenance filters for readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.functions import parse_decimal, parse_instant
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec

TYPED_COLUMNS = [
    "payload_id",
    "item_pos",
    "ingest_date",
    "station_id",
    "measure_id",
    "date_time",
    "value",
    "quality",
]

QUARANTINE_REASONS = ("null station", "null time", "null station and time")


def conform_schema(feed: DataFrame, keep_raw_time: bool = False) -> DataFrame:
    """Cast feed rows to typed readings without ever failing.

    ``date_time`` becomes a TIMESTAMP through the strict ISO parser and
    ``value`` a finite DOUBLE; bad text becomes NULL. ``quality`` is added
    as NULL when the feed has none. Lineage columns and texts that were
    copied before casting (``raw_value``) pass through, and with
    ``keep_raw_time`` the original time text is kept as ``raw_date_time``.
    """
    types = dict(feed.dtypes)
    for required in ("station_id", "date_time", "value"):
        if required not in types:
            raise ValueError(f"feed has no column {required!r}")
    quality = F.col("quality").cast("string") if "quality" in types else F.lit(None).cast("string")
    lineage = [c for c in ("payload_id", "file_path", "item_pos", "ingest_date", "raw_value") if c in types]
    cols = [F.col(c) for c in lineage] + [
        F.col("station_id").cast("string").alias("station_id"),
        (F.col("measure_id").cast("string") if "measure_id" in types else F.lit(None).cast("string")).alias("measure_id"),
        parse_instant(F.col("date_time")).alias("date_time"),
        parse_decimal(F.col("value"), types["value"]).alias("value"),
        quality.alias("quality"),
    ]
    if keep_raw_time:
        cols.append(F.col("date_time").cast("string").alias("raw_date_time"))
    return feed.select(*cols)


def is_valid(station: str = "station_id", time: str = "date_time") -> Column:
    return F.col(station).isNotNull() & F.col(time).isNotNull()


def rejection_reason(station: str = "station_id", time: str = "date_time") -> Column:
    s_null, t_null = F.col(station).isNull(), F.col(time).isNull()
    return (
        F.when(s_null & t_null, F.lit("null station and time"))
        .when(s_null, F.lit("null station"))
        .when(t_null, F.lit("null time"))
    )


def split_valid(typed: DataFrame) -> DataFrame:
    """Rows with both a station and a time; NULL values stay valid."""
    return typed.where(is_valid()).drop("raw_date_time")


def split_quarantined(typed: DataFrame) -> DataFrame:
    """Rows missing a station or a readable time, with the reason.

    Exactly the complement of :func:`split_valid`, so no row is lost.
    """
    return typed.where(~is_valid()).withColumn("reason", rejection_reason())


def _first_per_key(readings: DataFrame, keys: list[str], order: list[Column], deal_by: list[str] | None = None) -> DataFrame:
    """The first row of each key in the given order.

    Rows are dealt out by key (or by ``deal_by``, some of its columns) before anything is sorted.
    Otherwise each input split would be sorted first, and a split of a well compressed file holds tens
    of millions of readings.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = readings.repartition(*(deal_by or keys))
    return dealt.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _tiebreak(readings: DataFrame) -> list[Column]:
    cols = set(readings.columns)
    return [F.col(c).desc_nulls_last() for c in ("payload_id", "file_path", "item_pos") if c in cols]


def dedup_prefer_value(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per series key and time; a delivery with a value wins.

    Then the later ingest date, the larger payload id and item position.
    Applying it to its own output changes nothing.
    """
    keys = [*spec.key, spec.time]
    order = [F.col(spec.value).isNull().asc()]
    if "ingest_date" in readings.columns:
        order.append(F.col("ingest_date").desc_nulls_last())
    return _first_per_key(readings, keys, order + _tiebreak(readings))


def dedup_latest_ingest(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, deal_by: list[str] | None = None) -> DataFrame:
    """One row per series key and time; the newest delivery wins.

    Then a value over NULL, the larger payload id and item position. A
    newer NULL therefore supersedes an older value, as a revision should.
    ``deal_by`` names those key columns that later steps group by, so that
    they need not shuffle again.
    """
    keys = [*spec.key, spec.time]
    order = []
    if "ingest_date" in readings.columns:
        order.append(F.col("ingest_date").desc_nulls_last())
    order.append(F.col(spec.value).isNull().asc())
    return _first_per_key(readings, keys, order + _tiebreak(readings), deal_by)


DEDUP_COLUMNS = ["station_id", "measure_id", "date_time", "value", "quality", "ingest_date"]


def latest_valid(typed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Valid rows of a typed feed, newest delivery per key, in one window pass.

    Equal to ``dedup_latest_ingest(split_valid(typed))``. The validity test
    is applied after the ranking window, where Spark cannot push it down
    into the scan, so the strict time parser runs once per row instead of
    once in a filter and again in the projection. Until then each invalid
    row counts as a group of its own, so that many rows without a station
    or time do not meet in one task.
    """
    own_group = F.when(~is_valid(), F.xxhash64(*typed.columns))
    flagged = typed.withColumn("_valid", is_valid()).withColumn("_invalid_row", own_group)
    order = [F.col("ingest_date").desc_nulls_last()] if "ingest_date" in typed.columns else []
    order.append(F.col(spec.value).isNull().asc())
    ranked = _first_per_key(flagged, [*spec.key, spec.time, "_invalid_row"], order + _tiebreak(flagged))
    return ranked.where(F.col("_valid")).drop("_valid", "_invalid_row", "raw_date_time")


def measured_good(silver: DataFrame, qualities: tuple[str, ...] = ("Good",)) -> DataFrame:
    """Measured (not imputed) readings whose quality is exactly one given."""
    return silver.where(~F.col("is_imputed") & F.col("quality").isin(*qualities))


def imputed_only(silver: DataFrame) -> DataFrame:
    """Readings whose value was filled between neighbours."""
    return silver.where(F.col("is_imputed"))
