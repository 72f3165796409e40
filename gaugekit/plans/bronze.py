"""Jobs on landed payloads (``gauge_payloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.functions import parse_instant
from gaugekit.operators import payloads as payload_ops
from gaugekit.operators import summaries
from gaugekit.plans import sql_parts as q
from gaugekit.sources import bronze
from gaugekit.sources.tables import read_table
from gaugekit.sources.workspace import new_run_folder

SCAN_COLUMNS = ["payload_id", "ingest_date", "source_file", "item_count"]


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gauge_payloads")


def _landed(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    root = new_run_folder(spark, purpose) + "/bronze/readings"
    bronze.land_payloads(_payloads(spark, tables_dir), root)
    return root


def _scan_summary(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "payload_id", "ingest_date", "source_file", payload_ops.item_count().alias("item_count")
    )


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every payload as JSON, then scan the folder with the declared schema."""
    root = _landed(spark, tables_dir, "bronze-scan")
    return _scan_summary(bronze.scan_payloads(spark, root))


def bronze_partition_scan(spark: SparkSession, tables_dir: str, run_date: str = "") -> DataFrame:
    """Scan only one run's ingest-date folder; empty means the newest."""
    root = new_run_folder(spark, "bronze-partition-scan") + "/bronze/readings"
    payloads = _payloads(spark, tables_dir)
    wanted = payloads.where(F.col("ingest_date") == F.lit(run_date).cast("date")) if run_date else bronze.newest_payloads(payloads)
    bronze.land_payloads(wanted, root)
    day = run_date or bronze.partition_dates(spark, root)[-1]
    return _scan_summary(bronze.scan_partition(spark, root, day))


def latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ingest date among landed payloads."""
    return bronze.newest_ingest_date(_payloads(spark, tables_dir))


def bronze_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all payloads (twice, to show it replaces) and read them back."""
    root = new_run_folder(spark, "bronze-land") + "/bronze/readings"
    payloads = _payloads(spark, tables_dir)
    bronze.land_payloads(payloads, root)
    bronze.land_payloads(payloads, root)
    landed = bronze.scan_payloads(spark, root)
    typed_items = F.transform(
        "items",
        lambda x: F.struct(
            x.getField("measure").alias("measure"),
            x.getField("dateTime").alias("dateTime"),
            x.getField("value").cast("double").alias("value"),
            x.getField("quality").alias("quality"),
        ),
    )
    return landed.select("payload_id", "ingest_date", "source_file", "fetched_at", typed_items.alias("items"))


def flatten_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat reading row per payload item, with its lineage."""
    return payload_ops.flatten_readings(_payloads(spark, tables_dir))


def station_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct measure id with the station id it belongs to."""
    return payload_ops.station_keys(_payloads(spark, tables_dir))


def payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest date: payload counts, empty and failed ones, items and caps."""
    return payload_ops.payload_profile(_payloads(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload files landed more than once with identical items."""
    return payload_ops.duplicate_landings(_payloads(spark, tables_dir))


def capped_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that reached the fetch cap and may have been truncated."""
    return payload_ops.capped_payloads(_payloads(spark, tables_dir))


def daily_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed reading items per UTC day of their parsed time."""
    flat = payload_ops.flatten_readings(_payloads(spark, tables_dir))
    return summaries.daily_row_counts(flat.withColumn("date_time", parse_instant(F.col("date_time"))))


# -- expected results in SQL (DuckDB) -----------------------------------------
# Plain SQL over the input tables stating what each job returns; the tests
# compare the jobs with it.

_FLAT = (
    "SELECT payload_id, CAST(pos AS INT) AS item_pos, ingest_date, it.measure.\"@id\" AS measure_id, "
    "it.dateTime AS date_time, it.value AS value, it.quality AS quality FROM ("
    "SELECT payload_id, ingest_date, unnest(items) AS it, unnest(range(len(items))) AS pos "
    "FROM gauge_payloads)"
)
_SCAN = "SELECT payload_id, ingest_date, source_file, CAST(len(items) AS INT) AS item_count FROM gauge_payloads"

BRONZE_SCAN_SQL = _SCAN
BRONZE_PARTITION_SCAN_SQL = (
    f"SELECT * FROM ({_SCAN}) WHERE ingest_date = (SELECT max(ingest_date) FROM gauge_payloads)"
)
LATEST_PARTITION_SQL = "SELECT max(ingest_date) AS latest_ingest_date FROM gauge_payloads"
FLATTEN_READINGS_SQL = _FLAT
STATION_KEY_SQL = (
    f"SELECT measure_id, {q.station_of('measure_id')} AS station_id FROM ("
    f"SELECT DISTINCT measure_id FROM ({_FLAT}) WHERE measure_id IS NOT NULL)"
)
BRONZE_LAND_SQL = (
    "SELECT payload_id, ingest_date, source_file, timezone('UTC', fetched_at) AS fetched_at, items "
    "FROM gauge_payloads"
)
PAYLOAD_PROFILE_SQL = (
    "SELECT ingest_date, count(*) AS payloads, count_if(coalesce(len(items) = 0, false)) AS empty_payloads, "
    "count_if(items IS NULL) AS failed_payloads, coalesce(sum(coalesce(len(items), 0)), 0) AS items, "
    "CAST(max(coalesce(len(items), 0)) AS INT) AS max_items, "
    "count_if(coalesce(len(items) >= 5000, false)) AS capped_payloads FROM gauge_payloads GROUP BY 1"
)
DUPLICATE_LANDINGS_SQL = (
    "SELECT min(payload_id) AS payload_id, count(*) AS copies, CAST(any_value(len(items)) AS INT) AS item_count, "
    "min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date "
    "FROM gauge_payloads WHERE len(items) > 0 GROUP BY items HAVING count(*) >= 2"
)
CAPPED_PAYLOADS_SQL = (
    "SELECT payload_id, ingest_date, CAST(len(items) AS INT) AS item_count, "
    "list_filter(items, lambda x: x.measure.\"@id\" IS NOT NULL)[1].measure.\"@id\" AS measure_id, "
    "items[1].dateTime AS first_date_time, items[len(items)].dateTime AS last_date_time "
    "FROM gauge_payloads WHERE len(items) >= 5000"
)
DAILY_ROW_COUNTS_SQL = (
    f"SELECT CAST({q.instant('date_time')} AS DATE) AS date, count(*) AS rows FROM ({_FLAT}) GROUP BY 1"
)
