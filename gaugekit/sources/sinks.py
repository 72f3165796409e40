"""Silver, quarantine and gold of a deployment, and its high-water mark.

Silver is kept in parts by UTC reading day and quarantine by ingest date, so a run writes only the
parts that it touches. The functions return changes; whoever calls them decides what is published
together.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugekit.functions import utc_date
from gaugekit.operators import incremental
from gaugekit.sources.schemas import GOLD, GOLD_COLUMNS, MARK, QUARANTINE, SILVER, SILVER_COLUMNS
from gaugekit.sources.sizing import partition_sizes
from gaugekit.sources.versions import Change, StoredTables
from gaugekit.sources.workspace import read_text_file, write_text_file

DAY_COLUMN = "reading_date"


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn(DAY_COLUMN, utc_date(F.col("date_time")))


def silver_content(tables: StoredTables, readings: DataFrame) -> Change:
    """Readings as the whole new silver table."""
    return tables.write_parts("silver", _with_day(readings), DAY_COLUMN)


def silver_upsert(tables: StoredTables, batch: DataFrame, schema: T.StructType = SILVER) -> Change:
    """Silver with a batch merged in: matched keys replaced, new ones added, the rest kept.

    Each reading day that the batch touches is read and written once; other days are not opened. The
    batch is read several times, so it should be stored.
    """
    added = partition_sizes(_with_day(batch), DAY_COLUMN)
    stored = tables.current().tables.get("silver", {})
    most = {day: n + (stored[str(day)].rows if str(day) in stored else 0) for day, n in added.items()}
    merged = incremental.upsert(tables.read("silver", schema, parts=added), batch.select(*schema.names))
    return tables.write_parts("silver", _with_day(merged), DAY_COLUMN, replaced=added, sizes=most)


def read_silver(tables: StoredTables, days: Iterable[dt.date] | None = None) -> DataFrame:
    """Stored silver, or only its readings of some UTC days; empty if there is none yet."""
    return tables.read("silver", SILVER, parts=days)


def quarantine_dates(tables: StoredTables, rejected: DataFrame, run_dates: Iterable[dt.date]) -> Change:
    """The rejected rows of some ingest dates, in place of what earlier runs of these dates left."""
    return tables.write_parts("quarantine", rejected, "ingest_date", replaced=run_dates)


def read_quarantine(tables: StoredTables) -> DataFrame:
    return tables.read("quarantine", QUARANTINE)


def read_gold(tables: StoredTables) -> DataFrame:
    return tables.read("gold", GOLD).select(*GOLD_COLUMNS)


def write_mark(spark: SparkSession, path: str, last_loaded: str) -> None:
    """Store the high-water mark as a one-field JSON object."""
    write_text_file(spark, path, json.dumps({"last_loaded": last_loaded}))


def read_mark(spark: SparkSession, path: str) -> str | None:
    text = read_text_file(spark, path)
    if not text:
        return None
    return json.loads(text).get("last_loaded")


def mark_frame(spark: SparkSession, path: str) -> DataFrame:
    """The stored mark as a one-row DataFrame, or no rows when absent."""
    mark = read_mark(spark, path)
    return spark.createDataFrame([(mark,)] if mark else [], MARK)
