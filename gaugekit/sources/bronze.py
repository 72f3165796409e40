"""Landed payloads (bronze): one JSON document per fetch, by ingest date.

Files live under ``<root>/ingest_date=YYYY-MM-DD/``. Scans always use the
declared schema with text leaves, and filters on ``ingest_date`` prune whole
folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.settings import DEFAULT_SPEC
from gaugekit.sources.schemas import BRONZE_TEXT
from gaugekit.sources.sizing import partition_sizes, spread_by_partition
from gaugekit.sources.tables import use_utc

# Microsecond timestamps with an offset, used both ways so fetch times
# survive the round trip exactly.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_payloads(payloads: DataFrame, root: str) -> None:
    """Store each payload row as its own JSON file under its ingest date.

    Landing a table again replaces the files of each ingest date it holds
    and leaves other dates alone.
    """
    # Sized by readings: a payload holds up to the fetch cap.
    sizes = {day: n * DEFAULT_SPEC.fetch_cap for day, n in partition_sizes(payloads, "ingest_date").items()}
    rows = payloads.select("payload_id", "source_file", "fetched_at", "items", "ingest_date")
    (
        spread_by_partition(rows, "ingest_date", sizes, ("payload_id",))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .option("timestampFormat", _TS_FORMAT)
        .option("ignoreNullFields", True)
        .partitionBy("ingest_date")
        .json(root)
    )


def newest_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads of the newest ingest date; the date is a filter that the scan can use."""
    newest = payloads.agg(F.max("ingest_date")).first()[0]
    return payloads.where(F.col("ingest_date") == F.lit(newest))


def scan_payloads(spark: SparkSession, root: str) -> DataFrame:
    """All landed payloads with text leaves; ingest_date from the folder."""
    use_utc(spark)
    return (
        spark.read.schema(BRONZE_TEXT)
        .option("timestampFormat", _TS_FORMAT)
        .option("mode", "PERMISSIVE")
        .json(root)
    )


def newest_ingest_date(payloads: DataFrame):
    """The greatest ingest date present, from partition values only."""
    return payloads.agg(F.max("ingest_date").alias("latest_ingest_date"))


def scan_partition(spark: SparkSession, root: str, run_date: str | dt.date | None) -> DataFrame:
    """Payloads of one ingest date; an empty run date picks the newest one.

    The filter is on the partition column, so Spark lists and reads only
    that folder.
    """
    payloads = scan_payloads(spark, root)
    day = resolve_run_date(payloads, run_date)
    return payloads.where(F.col("ingest_date") == F.lit(day))


def resolve_run_date(payloads: DataFrame, run_date: str | dt.date | None) -> dt.date | None:
    """The run date to process: the one given, or the newest landed date."""
    if isinstance(run_date, dt.date):
        return run_date
    if run_date:
        return dt.date.fromisoformat(run_date)
    row = payloads.select("ingest_date").agg(F.max("ingest_date")).first()
    return row[0] if row else None


def partition_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Ingest dates that have a folder under ``root``, from the listing alone.

    Costs one directory listing instead of a scan, whatever the data size.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    days = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("ingest_date="):
            try:
                days.append(dt.date.fromisoformat(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(days)


def land_feed(feed: DataFrame, root: str) -> None:
    """Store flat-feed rows as Parquet files under their ingest date.

    This is the layout a delivery landing zone has, and what the streaming
    jobs read: each ingest date's files appear together.
    """
    sizes = partition_sizes(feed, "ingest_date")
    (
        spread_by_partition(feed, "ingest_date", sizes, ("payload_id", "item_pos"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(root)
    )
