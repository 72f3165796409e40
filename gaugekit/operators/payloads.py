"""Landed payloads: flattening, station keys and payload-level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.functions import station_from_measure
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec


def item_count(items: str = "items"):
    """Number of elements; NULL for a NULL list (ANSI ``size`` semantics)."""
    return F.when(F.col(items).isNotNull(), F.size(items)).cast("int")


def flatten_readings(payloads: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its payload lineage.

    ``item_pos`` is the element's 0-based position; empty and NULL lists
    give no rows. Values keep the type they have in the payload.
    """
    exploded = payloads.select(
        "payload_id",
        "ingest_date",
        F.posexplode("items").alias("item_pos", "item"),
    )
    return exploded.select(
        "payload_id",
        "item_pos",
        "ingest_date",
        F.col("item.measure").getField("@id").alias("measure_id"),
        F.col("item.dateTime").alias("date_time"),
        F.col("item.value").alias("value"),
        F.col("item.quality").alias("quality"),
    )


def with_station_key(readings: DataFrame, measure_col: str = "measure_id") -> DataFrame:
    """Add ``station_id`` derived from the measure URL (NULL when absent)."""
    return readings.withColumn("station_id", station_from_measure(F.col(measure_col)))


def station_keys(payloads: DataFrame) -> DataFrame:
    """Distinct measure ids of all items with the station id each maps to."""
    measures = (
        payloads.select(F.explode("items.measure").alias("m"))
        .select(F.col("m").getField("@id").alias("measure_id"))
        .where(F.col("measure_id").isNotNull())
        .distinct()
    )
    return measures.select("measure_id", station_from_measure(F.col("measure_id")).alias("station_id"))


def payload_profile(payloads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per ingest date: payloads, empty and failed ones, items, caps."""
    n = item_count()
    return payloads.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(n == 0).alias("empty_payloads"),
        F.count_if(F.col("items").isNull()).alias("failed_payloads"),
        F.sum(F.coalesce(n, F.lit(0))).cast("bigint").alias("items"),
        F.max(F.coalesce(n, F.lit(0))).cast("int").alias("max_items"),
        F.count_if(n >= spec.fetch_cap).alias("capped_payloads"),
    )


def capped_payloads(payloads: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Payloads whose list reached the fetch cap and may be truncated."""
    n = item_count()
    capped = payloads.where(n >= spec.fetch_cap)
    first_measured = F.get(
        F.filter("items", lambda x: x.getField("measure").getField("@id").isNotNull()), 0
    )
    return capped.select(
        "payload_id",
        "ingest_date",
        n.alias("item_count"),
        first_measured.getField("measure").getField("@id").alias("measure_id"),
        F.get("items", 0).getField("dateTime").alias("first_date_time"),
        F.get("items", n - 1).getField("dateTime").alias("last_date_time"),
    )


def duplicate_landings(payloads: DataFrame) -> DataFrame:
    """Groups of payloads landed more than once with identical items.

    Payloads are grouped by a SHA-256 fingerprint of their items (NULLs
    kept, order kept) so the shuffle carries a small key instead of whole
    arrays. Only non-empty lists take part.
    """
    n = item_count()
    keyed = payloads.where(n > 0).select(
        "payload_id",
        "ingest_date",
        n.alias("item_count"),
        F.sha2(F.to_json("items"), 256).alias("fingerprint"),
    )
    groups = keyed.groupBy("fingerprint", "item_count").agg(
        F.min("payload_id").alias("payload_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "payload_id", "copies", "item_count", "first_ingest_date", "last_ingest_date"
    )
