"""Declared schemas, so that no scan infers types from content."""

from __future__ import annotations

from pyspark.sql import types as T

# One reading inside a landed payload. Leaves are text: one bad value must
# not spoil the document, and typing happens later with strict parsers.
PAYLOAD_ITEM_TEXT = T.StructType(
    [
        T.StructField("measure", T.StructType([T.StructField("@id", T.StringType())])),
        T.StructField("dateTime", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("quality", T.StringType()),
    ]
)

PAYLOAD_ITEM = T.StructType(
    [
        T.StructField("measure", T.StructType([T.StructField("@id", T.StringType())])),
        T.StructField("dateTime", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

# A landed payload file as the bronze folder stores it; ingest_date comes
# from the partition folder name.
BRONZE_TEXT = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(PAYLOAD_ITEM_TEXT)),
        T.StructField("ingest_date", T.DateType()),
    ]
)

# The flat text feed: one row per reading per delivery.
RAW_FEED = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("measure_id", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("quality", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("measure_id", T.StringType()),
        T.StructField("date_time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("is_imputed", T.BooleanType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("mean_value", T.DoubleType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("imputed_count", T.LongType()),
        T.StructField("completeness", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)
GOLD_COLUMNS = [
    "station_id",
    "date",
    "min_value",
    "max_value",
    "mean_value",
    "reading_count",
    "imputed_count",
    "completeness",
]

QUARANTINE = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("measure_id", T.StringType()),
        T.StructField("raw_date_time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = QUARANTINE.names

# Silver and quarantine of a deployment that refines raw response bodies: each
# row names the file it came from.
TRACED_SILVER = T.StructType([*SILVER.fields, T.StructField("ingest_date", T.DateType()), T.StructField("file_path", T.StringType())])
TRACED_QUARANTINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        *(f for f in QUARANTINE.fields if f.name in ("item_pos", "ingest_date", "measure_id", "raw_date_time")),
        T.StructField("raw_value", T.StringType()),
        *(f for f in QUARANTINE.fields if f.name in ("quality", "reason")),
    ]
)

MARK = T.StructType([T.StructField("last_loaded", T.StringType())])

# Fetched readings of one measure, as the readings service returns them.
FETCH_ITEM = T.StructType(
    [
        T.StructField("dateTime", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)
