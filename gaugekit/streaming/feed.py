"""Streams over the flat feed: stuck-sensor alerts and daily row counts.

The feed is read from a landing folder of Parquet files partitioned by
ingest date. Neither stream has a lateness cut-off: late rows update the
days and series they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugekit.functions import parse_instant, utc_date
from gaugekit.operators import cleaning, sequence
from gaugekit.plans import feed as feed_jobs
from gaugekit.plans import sql_parts as q
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec
from gaugekit.sources import bronze, sinks
from gaugekit.sources.schemas import RAW_FEED, SILVER
from gaugekit.sources.tables import read_table, use_utc
from gaugekit.sources.versions import Change, StoredTables
from gaugekit.sources.workspace import new_run_folder, remove_own_folder

RESOLVED = StructType([*SILVER.fields[:5], *(f for f in RAW_FEED.fields if f.name in ("ingest_date", "payload_id", "item_pos"))])
RESOLVED_COLUMNS = RESOLVED.names
ALERTS = StructType([f for f in SILVER.fields if f.name == "station_id"]).add("window_end", "timestamp").add("stuck_value", "double")
DAY_COUNTS = StructType([f for f in SILVER.fields if f.name == "station_id"]).add("day", "date").add("known", "long")
DAILY_COUNTS = StructType().add("date", "date").add("rows", "long").add("late_rows", "long")


def _feed_stream(spark: SparkSession, landing: str) -> DataFrame:
    use_utc(spark)
    return spark.readStream.schema(RAW_FEED).parquet(landing)


def merge_resolved(tables: StoredTables, rows: DataFrame, days: list, spec: SeriesSpec = DEFAULT_SPEC) -> Change:
    """Fold new valid rows into the resolved table, newest delivery winning.

    The resolved table keeps the ranking columns, so a row that arrives
    later but ranks lower never replaces a better one. Only the reading
    days the new rows touch are rewritten.
    """
    known = tables.read("resolved", RESOLVED, parts=days).unionByName(rows)
    resolved = cleaning.dedup_latest_ingest(known, spec).withColumn("day", utc_date(F.col(spec.time)))
    return tables.write_parts("resolved", resolved, "day", replaced=days)


def _months(days: list[dt.date]) -> set[dt.date]:
    """Counts and alerts are few, so they are kept in parts by month."""
    return {day.replace(day=1) for day in days}


def update_alerts(tables: StoredTables, valid: DataFrame, staging: str, spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Fold new valid rows in and bring the alerts up to date, without reading the whole table.

    Known readings are counted per station and day. From these counts follows on which days alerts can
    have changed and which other days decide that; only their readings are looked at again. Resolved
    readings, counts and alerts are published together.
    """
    valid.select(*RESOLVED_COLUMNS).write.mode("overwrite").parquet(staging)
    rows = tables.spark.read.schema(RESOLVED).parquet(staging)
    day = utc_date(F.col(spec.time))
    changed = rows.select(*spec.key, day.alias("day")).distinct()
    days = [r[0] for r in changed.select("day").distinct().collect()]

    resolved = merge_resolved(tables, rows, days, spec)
    fresh = tables.read("resolved", RESOLVED, parts=days, version=tables.preview(resolved))
    counted = fresh.groupBy(*spec.key, day.alias("day")).agg(F.count(spec.value).alias("known"))
    others = tables.read("day_counts", DAY_COUNTS, parts=_months(days)).where(~F.col("day").isin(days))
    counts = tables.write_parts("day_counts", others.unionByName(counted).withColumn("month", F.trunc("day", "month")), "month", replaced=_months(days))

    after = tables.preview(resolved, counts)
    reach = sequence.alert_reach(tables.read("day_counts", DAY_COUNTS, version=after), changed, spec).persist()
    needed, affected = ([r[0] for r in part.select("day").distinct().collect()] for part in (reach, reach.where("affected")))
    context = tables.read("resolved", RESOLVED, parts=needed, version=after).withColumn("day", day)
    found = sequence.flatline_alerts(context.join(reach.drop("affected"), [*spec.key, "day"], "left_semi"), spec)
    dated = found.select(*ALERTS.names).withColumn("day", utc_date(F.col("window_end")))
    redone = reach.where("affected").drop("affected")
    kept = tables.read("alerts", ALERTS, parts=_months(affected)).withColumn("day", utc_date(F.col("window_end"))).join(redone, [*spec.key, "day"], "left_anti")
    alerts = kept.unionByName(dated.join(redone, [*spec.key, "day"], "left_semi"))
    by_month = alerts.withColumn("month", F.trunc("day", "month"))
    tables.publish(resolved, counts, tables.write_parts("alerts", by_month, "month", replaced=_months(affected)))
    reach.unpersist()


def run_flatline_stream(spark: SparkSession, landing: str, root: str,
                        spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Resolve streamed feed rows and keep the alert set up to date.

    Each micro-batch looks again only at the days on which its readings can
    raise or withdraw alerts. Returns the stored alerts.
    """
    tables = StoredTables(spark, f"{root}/tables")

    def handle(micro: DataFrame, epoch_id: int) -> None:
        staging = f"{root}/_staging/epoch-{epoch_id}"
        update_alerts(tables, cleaning.split_valid(cleaning.conform_schema(micro)), staging, spec)
        remove_own_folder(spark, staging)

    query = (
        _feed_stream(spark, landing)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoints/flatline")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read("alerts", ALERTS)


def daily_counts_stream(feed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Running rows and late rows per UTC reading day (NULL day for bad times)."""
    day = utc_date(parse_instant(F.col("date_time")))
    late = F.datediff(F.col("ingest_date"), day) > spec.lookback_days
    return feed.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )


def run_daily_counts_stream(spark: SparkSession, landing: str, root: str,
                            spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep the per-day counts table current and return it.

    The aggregation state holds one row per day, so it stays small. Each
    micro-batch emits the days it changed (update mode), which replace
    their rows in the table.
    """
    tables = StoredTables(spark, f"{root}/tables")

    def handle(changed: DataFrame, epoch_id: int) -> None:
        changed = changed.select(*DAILY_COUNTS.names)
        touched = changed.select(F.col("date").alias("_d"))
        stored = tables.read("daily_row_counts", DAILY_COUNTS)
        kept = stored.join(touched, stored["date"].eqNullSafe(touched["_d"]), "left_anti")
        tables.publish(tables.write("daily_row_counts", kept.unionByName(changed)))

    query = (
        daily_counts_stream(_feed_stream(spark, landing), spec)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoints/daily_counts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read("daily_row_counts", DAILY_COUNTS)


def stream_flatline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the flat feed by ingest date, stream it, return the final alerts."""
    root = new_run_folder(spark, "stream-flatline")
    landing = f"{root}/landing/readings"
    bronze.land_feed(read_table(spark, tables_dir, "raw_readings"), landing)
    return run_flatline_stream(spark, landing, root)


def stream_daily_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the flat feed by ingest date, stream it, return per-day counts."""
    root = new_run_folder(spark, "stream-counts")
    landing = f"{root}/landing/readings"
    bronze.land_feed(read_table(spark, tables_dir, "raw_readings"), landing)
    return run_daily_counts_stream(spark, landing, root)


# -- expected results in SQL (DuckDB) -----------------------------------------
# Final results after the whole feed has streamed.

STREAM_FLATLINE_ALERTS_SQL = q.flat_alerts(feed_jobs.DEDUP_LATEST_INGEST_SQL)
STREAM_DAILY_ROW_COUNTS_SQL = (
    f"SELECT CAST({q.instant('date_time')} AS DATE) AS date, count(*) AS rows, "
    f"count_if(coalesce(date_diff('day', CAST({q.instant('date_time')} AS DATE), ingest_date) > 35, false)) "
    "AS late_rows FROM raw_readings GROUP BY 1"
)
