"""The nightly run from landed payloads to silver, alerts, gold and the mark.

A run has two steps so that a failure can never move the mark past data
that is not stored:

1. :func:`refine_step` reads one ingest date's payload folder and publishes
   that date's quarantine together with silver, into which the cleaned batch
   is upserted; only the days the batch touches are written.
2. :func:`publish_step` recomputes alerts and gold from all of silver,
   publishes both together and stores the mark last.

Re-running a stopped or finished run is safe: quarantine is replaced per
date, the upsert is idempotent and the mark comes from the data, never the
clock.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gaugekit.functions import utc_date
from gaugekit.operators import cleaning, incremental, payloads as payload_ops, sequence, summaries
from gaugekit.operators.cleaning import DEDUP_COLUMNS
from gaugekit.plans import sql_parts as q
from gaugekit.plans.bronze import FLATTEN_READINGS_SQL as _FLAT_ITEMS
from gaugekit.plans.feed import INTERPOLATE_GAPS_SQL as _FEED_FILLED
from gaugekit.plans.feed import SPLIT_QUARANTINED_SQL as _FEED_REJECTED
from gaugekit.plans.feed import SPLIT_VALID_SQL as _FEED_VALID
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec
from gaugekit.sources import bronze, sinks
from gaugekit.sources.schemas import GOLD, GOLD_COLUMNS, QUARANTINE_COLUMNS, SILVER, SILVER_COLUMNS
from gaugekit.sources.tables import read_table, spread
from gaugekit.sources.versions import StoredTables
from gaugekit.sources.workspace import new_run_folder, remove_own_folder


@dataclass(frozen=True)
class Layout:
    """Folders of one deployment: landed payloads, stored tables and the mark."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/readings"

    def tables(self, spark: SparkSession) -> StoredTables:
        """Silver, quarantine, gold and alerts."""
        return StoredTables(spark, f"{self.root}/tables")

    @property
    def mark(self) -> str:
        return f"{self.root}/meta/watermark.json"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"


def new_layout(spark: SparkSession, purpose: str) -> Layout:
    return Layout(new_run_folder(spark, purpose))


# -- batch construction ------------------------------------------------------


def typed_batch(payloads: DataFrame) -> DataFrame:
    """Flatten payloads, derive station keys and cast, raw time text kept."""
    flat = spread(payload_ops.with_station_key(payload_ops.flatten_readings(payloads)))
    return cleaning.conform_schema(flat, keep_raw_time=True)


def quarantine_rows(typed: DataFrame) -> DataFrame:
    return cleaning.split_quarantined(typed).select(*QUARANTINE_COLUMNS)


def clean_batch(typed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Valid rows, newest delivery per key, short gaps filled within the batch."""
    latest = cleaning.latest_valid(typed, spec).select(*DEDUP_COLUMNS)
    return sequence.interpolate_gaps(latest.drop("ingest_date"), spec).select(*SILVER_COLUMNS)


def clean_batches(typed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, lineage: tuple[str, ...] = ()) -> DataFrame:
    """Clean several ingest dates at once, each exactly as its own batch.

    Each date is deduplicated and filled on its own rows only (the date is
    part of every key), then per (station, time) the row of the latest date
    wins, as if the dates had been upserted one after another in order.
    ``lineage`` names columns of the winning delivery to keep.
    """
    per_date = SeriesSpec(**{**spec.__dict__, "key": ("ingest_date", *spec.key)})
    latest = cleaning.latest_valid(typed, per_date).select(*dict.fromkeys([*DEDUP_COLUMNS, *lineage]))
    filled = sequence.interpolate_gaps(latest, per_date)
    w = Window.partitionBy(*spec.key, spec.time).orderBy(F.col("ingest_date").desc())
    newest = filled.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return newest.select(*SILVER_COLUMNS, *lineage)


# -- silver merge ------------------------------------------------------------


def store_silver(spark: SparkSession, layout: Layout, readings: DataFrame) -> None:
    """Start a deployment from readings that are already clean."""
    tables = layout.tables(spark)
    tables.publish(sinks.silver_content(tables, readings.select(*SILVER_COLUMNS)))


def merge_into_silver(spark: SparkSession, layout: Layout, batch_path: str) -> None:
    """Upsert a staged batch into silver, rewriting only the touched days."""
    tables = layout.tables(spark)
    tables.publish(sinks.silver_upsert(tables, spark.read.schema(SILVER).parquet(batch_path)))


def touched_days(batch: DataFrame) -> list[dt.date]:
    """UTC reading days present in a batch; one row per day reaches the driver."""
    rows = batch.select(utc_date(F.col("date_time")).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def stage(df: DataFrame, path: str, observation: Observation | None = None, *metrics) -> DataFrame:
    """Write ``df`` once to a folder this run owns and read it back.

    This cuts the lineage, so later steps and recomputation after a lost
    executor start from stored files instead of repeating the chain.
    """
    if observation is not None:
        df = df.observe(observation, *metrics)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- the two steps -----------------------------------------------------------


@dataclass
class RunState:
    run_date: dt.date | None
    batch_path: str | None


def refine_step(spark: SparkSession, layout: Layout, run_date: str | dt.date | None = None,
                spec: SeriesSpec = DEFAULT_SPEC) -> RunState:
    """Quarantine and upsert one ingest date; gold and the mark stay as they are."""
    if isinstance(run_date, dt.date):
        day = run_date
    elif run_date:
        day = dt.date.fromisoformat(run_date)
    else:
        dates = bronze.partition_dates(spark, layout.bronze)
        day = dates[-1] if dates else None
    if day is None:
        return RunState(None, None)
    payloads = bronze.scan_payloads(spark, layout.bronze).where(F.col("ingest_date") == F.lit(day))
    typed_path, batch_path = layout.staging("typed"), layout.staging("batch")
    typed = stage(typed_batch(payloads), typed_path)
    batch = stage(clean_batch(typed, spec), batch_path)
    tables = layout.tables(spark)
    tables.publish(sinks.quarantine_dates(tables, quarantine_rows(typed), [day]), sinks.silver_upsert(tables, batch))
    remove_own_folder(spark, typed_path)
    return RunState(day, batch_path)


def publish_step(spark: SparkSession, layout: Layout, spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Alerts and gold from all of silver, then the mark, strictly last."""
    tables = layout.tables(spark)
    silver = sinks.read_silver(tables)
    tables.publish(
        tables.write("alerts", sequence.flatline_alerts(silver, spec).drop("run_start")),
        tables.write("gold", summaries.daily_summary(silver, spec)),
    )
    newest = incremental.watermark(silver, spec).first()
    if newest is not None:
        sinks.write_mark(spark, layout.mark, newest["last_loaded"])


def run_nightly(spark: SparkSession, layout: Layout, run_date: str | dt.date | None = None,
                spec: SeriesSpec = DEFAULT_SPEC) -> RunState:
    state = refine_step(spark, layout, run_date, spec)
    publish_step(spark, layout, spec)
    return state


def backfill(spark: SparkSession, layout: Layout, dates_per_job: int = 92,
             spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Replay every landed ingest date in ascending order.

    Dates are processed in groups; within a group each date is its own
    batch and later dates win, which equals upserting them one by one. The
    quarantine of each date is replaced, and the mark advances after each
    group.
    """
    dates = bronze.partition_dates(spark, layout.bronze)
    for start in range(0, len(dates), max(1, dates_per_job)):
        group = dates[start:start + dates_per_job]
        payloads = bronze.scan_payloads(spark, layout.bronze).where(F.col("ingest_date").isin(group))
        typed_path, batch_path = layout.staging("typed"), layout.staging("batch")
        typed = stage(typed_batch(payloads), typed_path)
        batch = stage(clean_batches(typed, spec), batch_path)
        tables = layout.tables(spark)
        tables.publish(sinks.quarantine_dates(tables, quarantine_rows(typed), group), sinks.silver_upsert(tables, batch))
        remove_own_folder(spark, typed_path)
        remove_own_folder(spark, batch_path)
        newest = incremental.watermark(sinks.read_silver(layout.tables(spark)), spec).first()
        if newest is not None:
            sinks.write_mark(spark, layout.mark, newest["last_loaded"])


def refresh_gold_days(spark: SparkSession, layout: Layout, batch_path: str,
                      spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Recompute gold only for the (station, day) pairs a batch touched.

    Gold is kept in parts by day; each touched day is rebuilt from its stored
    untouched rows plus recomputed touched pairs. Other days are not rewritten.
    """
    batch = spark.read.parquet(batch_path)
    pairs = batch.select(*spec.key, utc_date(F.col(spec.time)).alias("date")).distinct()
    days = touched_days(batch)
    tables = layout.tables(spark)
    silver = sinks.read_silver(tables, days).withColumn("date", utc_date(F.col(spec.time)))
    touched = silver.join(pairs, on=[*spec.key, "date"], how="left_semi").select(*SILVER_COLUMNS)
    fresh = summaries.daily_summary(touched, spec).select(*GOLD_COLUMNS)
    kept = tables.read("gold", GOLD, parts=days).join(pairs, on=[*spec.key, "date"], how="left_anti")
    tables.publish(tables.write_parts("gold", kept.select(*GOLD_COLUMNS).unionByName(fresh), "date", replaced=days))


# -- jobs over the input tables ----------------------------------------------


def _prepare(spark: SparkSession, tables_dir: str, purpose: str, every_date: bool = False) -> Layout:
    """A fresh deployment holding the stored silver and the payloads of the newest night, or of all."""
    layout = new_layout(spark, purpose)
    payloads = read_table(spark, tables_dir, "gauge_payloads")
    bronze.land_payloads(payloads if every_date else bronze.newest_payloads(payloads), layout.bronze)
    store_silver(spark, layout, read_table(spark, tables_dir, "silver_readings"))
    return layout


def refine_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run for the newest landed date; returns the new silver."""
    layout = _prepare(spark, tables_dir, "refine-batch")
    run_nightly(spark, layout, run_date="")
    return sinks.read_silver(layout.tables(spark))


def refine_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped before gold and the mark, then run again in full."""
    layout = _prepare(spark, tables_dir, "refine-rerun")
    refine_step(spark, layout, run_date="")
    run_nightly(spark, layout, run_date="")
    return sinks.read_silver(layout.tables(spark))


def refine_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed date replayed in order over the stored silver."""
    layout = _prepare(spark, tables_dir, "refine-backfill", every_date=True)
    backfill(spark, layout)
    return sinks.read_silver(layout.tables(spark))


def gold_refresh_touched_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run that refreshes gold only on the days its batch touched."""
    layout = _prepare(spark, tables_dir, "gold-refresh")
    tables = layout.tables(spark)
    tables.publish(tables.write_parts("gold", summaries.daily_summary(sinks.read_silver(tables)).select(*GOLD_COLUMNS), "date"))
    state = refine_step(spark, layout, run_date="")
    if state.batch_path:
        refresh_gold_days(spark, layout, state.batch_path)
    return sinks.read_gold(tables)


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest date's rejected rows, written twice, read back once."""
    layout = new_layout(spark, "quarantine")
    bronze.land_payloads(bronze.newest_payloads(read_table(spark, tables_dir, "gauge_payloads")), layout.bronze)
    day = bronze.partition_dates(spark, layout.bronze)[-1]
    payloads = bronze.scan_payloads(spark, layout.bronze).where(F.col("ingest_date") == F.lit(day))
    rejected = quarantine_rows(typed_batch(payloads))
    tables = layout.tables(spark)
    for _ in range(2):
        tables.publish(sinks.quarantine_dates(tables, rejected, [day]))
    return sinks.read_quarantine(tables)


# -- the flat feed as one batch ----------------------------------------------


def refine_feed_into(spark: SparkSession, layout: Layout, feed: DataFrame,
                     spec: SeriesSpec = DEFAULT_SPEC) -> dict:
    """Cast, quarantine, deduplicate, fill and upsert a flat feed.

    Each stage is written once and counted while it is written, so the
    audit counts never recompute the chain.
    """
    typed_obs = Observation("typed")
    valid_col = cleaning.is_valid()
    typed = stage(
        cleaning.conform_schema(spread(feed), keep_raw_time=True),
        layout.staging("typed"),
        typed_obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid_col).alias("valid_rows"),
        F.count_if(~valid_col).alias("quarantined_rows"),
    )
    rejected = cleaning.split_quarantined(typed).select(*QUARANTINE_COLUMNS)
    delivered = [r[0] for r in typed.select("ingest_date").distinct().collect()]
    batch_obs = Observation("batch")
    batch_path = layout.staging("batch")
    clean_batch(typed, spec).observe(
        batch_obs,
        F.count(F.lit(1)).alias("deduplicated_rows"),
        F.count_if(F.col("is_imputed")).alias("imputed_rows"),
    ).write.mode("overwrite").parquet(batch_path)
    tables = layout.tables(spark)
    batch = spark.read.schema(SILVER).parquet(batch_path)
    tables.publish(sinks.quarantine_dates(tables, rejected, delivered), sinks.silver_upsert(tables, batch))
    return {**typed_obs.get, **batch_obs.get}


def feed_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flat feed as one batch, upserted into the stored silver."""
    layout = new_layout(spark, "feed-refine")
    store_silver(spark, layout, read_table(spark, tables_dir, "silver_readings"))
    refine_feed_into(spark, layout, read_table(spark, tables_dir, "raw_readings"))
    return sinks.read_silver(layout.tables(spark))


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts of one flat-feed run, from raw rows to alerts."""
    layout = new_layout(spark, "run-audit")
    store_silver(spark, layout, read_table(spark, tables_dir, "silver_readings"))
    counts = refine_feed_into(spark, layout, read_table(spark, tables_dir, "raw_readings"))
    silver = sinks.read_silver(layout.tables(spark))
    counts["stored_rows"] = silver.count()
    counts["alert_rows"] = sequence.flatline_alerts(silver).count()
    names = [
        "raw_rows", "valid_rows", "quarantined_rows", "deduplicated_rows",
        "imputed_rows", "stored_rows", "alert_rows",
    ]
    return spark.createDataFrame(
        [tuple(int(counts[k]) for k in names)], ", ".join(f"{k} bigint" for k in names)
    )


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest ingest date of the flat feed into stored silver."""
    layout = new_layout(spark, "upsert")
    store_silver(spark, layout, read_table(spark, tables_dir, "silver_readings"))
    _merge_newest_feed_date(spark, layout, tables_dir)
    return sinks.read_silver(layout.tables(spark))


def _merge_newest_feed_date(spark: SparkSession, layout: Layout, tables_dir: str) -> str:
    feed = read_table(spark, tables_dir, "raw_readings")
    newest = feed.agg(F.max("ingest_date")).first()[0]
    batch = clean_batch(cleaning.conform_schema(spread(feed.where(F.col("ingest_date") == F.lit(newest)))))
    batch_path = layout.staging("batch")
    batch.write.mode("overwrite").parquet(batch_path)
    merge_into_silver(spark, layout, batch_path)
    return batch_path


def replay_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the same batch twice and compare the two stored results."""
    layout = new_layout(spark, "replay")
    store_silver(spark, layout, read_table(spark, tables_dir, "silver_readings"))
    batch_path = _merge_newest_feed_date(spark, layout, tables_dir)
    tables = layout.tables(spark)
    first = sinks.read_silver(tables)
    merge_into_silver(spark, layout, batch_path)
    second = sinks.read_silver(tables)
    return incremental.compare_replay(first, second)


# -- expected results in SQL (DuckDB) -----------------------------------------
# Plain SQL over the input tables stating what each job returns; the tests
# compare the jobs with it.

_NEWEST_DATE = "(SELECT max(ingest_date) FROM gauge_payloads)"


def _typed_items(where: str) -> str:
    return (
        f"SELECT payload_id, item_pos, ingest_date, {q.station_of('measure_id')} AS station_id, measure_id, "
        f"{q.instant('date_time')} AS date_time, {q.finite('value')} AS value, quality, "
        f"date_time AS raw_date_time FROM ({_FLAT_ITEMS}) WHERE {where}"
    )


def _cleaned(typed: str, per_date: bool) -> str:
    by = "ingest_date, station_id" if per_date else "station_id"
    valid = f"SELECT * FROM ({typed}) WHERE station_id IS NOT NULL AND date_time IS NOT NULL"
    latest = (
        f"SELECT station_id, measure_id, date_time, value, quality, ingest_date FROM ({valid}) "
        f"QUALIFY row_number() OVER (PARTITION BY {by}, date_time ORDER BY {q.LATEST_ORDER}) = 1"
    )
    filled = q.interpolated(
        latest, keys=by, cols="station_id, measure_id, date_time, value, quality, ingest_date"
    )
    return (
        f"SELECT station_id, measure_id, date_time, value, quality, is_imputed FROM ({filled}) "
        "QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY ingest_date DESC) = 1"
    )


_NEWEST_TYPED = _typed_items(f"ingest_date = {_NEWEST_DATE}")
_BATCH_SILVER = q.upserted(q.SILVER, _cleaned(_NEWEST_TYPED, per_date=False))
_FEED_NEWEST = (
    f"SELECT * FROM ({_FEED_FILLED.replace('FROM raw_readings', 'FROM raw_readings WHERE ingest_date = (SELECT max(ingest_date) FROM raw_readings)')})"
)
_FEED_SILVER = q.upserted(q.SILVER, _FEED_FILLED)

REFINE_BATCH_SQL = _BATCH_SILVER
REFINE_RERUN_SQL = _BATCH_SILVER
REFINE_BACKFILL_SQL = q.upserted(q.SILVER, _cleaned(_typed_items("true"), per_date=True))
GOLD_REFRESH_TOUCHED_DAYS_SQL = q.daily(_BATCH_SILVER)
QUARANTINE_SINK_SQL = (
    "SELECT payload_id, item_pos, ingest_date, measure_id, raw_date_time, value, quality, "
    f"{q.REASON} AS reason FROM ({_NEWEST_TYPED}) WHERE station_id IS NULL OR date_time IS NULL"
)
UPSERT_SQL = q.upserted(q.SILVER, _FEED_NEWEST)
REPLAY_IDEMPOTENT_SQL = (
    "SELECT count(*) AS rows_after_first, count(*) AS rows_after_second, 0::BIGINT AS rows_differing "
    f"FROM ({UPSERT_SQL})"
)
FEED_REFINE_SQL = _FEED_SILVER
RUN_AUDIT_SQL = (
    "SELECT (SELECT count(*) FROM raw_readings) AS raw_rows, "
    f"(SELECT count(*) FROM ({_FEED_VALID})) AS valid_rows, "
    f"(SELECT count(*) FROM ({_FEED_REJECTED})) AS quarantined_rows, "
    f"(SELECT count(*) FROM ({_FEED_FILLED})) AS deduplicated_rows, "
    f"(SELECT count_if(is_imputed) FROM ({_FEED_FILLED})) AS imputed_rows, "
    f"(SELECT count(*) FROM ({_FEED_SILVER})) AS stored_rows, "
    f"(SELECT count(*) FROM ({q.flat_alerts(_FEED_SILVER)})) AS alert_rows"
)
