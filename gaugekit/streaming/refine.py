"""The nightly run as a stream of landed payload files."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.operators import incremental
from gaugekit.plans import nightly
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec
from gaugekit.sources import bronze, sinks
from gaugekit.sources.schemas import BRONZE_TEXT
from gaugekit.sources.tables import read_table, use_utc
from gaugekit.sources.workspace import read_text_file, remove_own_folder, write_text_file


def _applied_path(layout: nightly.Layout) -> str:
    return f"{layout.root}/meta/applied_through.json"


def _applied_through(spark: SparkSession, layout: nightly.Layout) -> dt.date | None:
    text = read_text_file(spark, _applied_path(layout))
    return dt.date.fromisoformat(json.loads(text)["ingest_date"]) if text else None


def apply_dates(spark: SparkSession, layout: nightly.Layout, dates: list[dt.date],
                spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Run the nightly refine for ``dates`` (ascending) as one unit.

    Every file of each date is read from the landing folder, so a date that
    arrived over several micro-batches is still one batch.
    """
    if not dates:
        return
    payloads = bronze.scan_payloads(spark, layout.bronze).where(F.col("ingest_date").isin(dates))
    typed_path, batch_path = layout.staging("typed"), layout.staging("batch")
    typed = nightly.stage(nightly.typed_batch(payloads), typed_path)
    batch = nightly.stage(nightly.clean_batches(typed, spec), batch_path)
    tables = layout.tables(spark)
    tables.publish(sinks.quarantine_dates(tables, nightly.quarantine_rows(typed), dates), sinks.silver_upsert(tables, batch))
    remove_own_folder(spark, typed_path)
    remove_own_folder(spark, batch_path)


def refine_micro_batch(spark: SparkSession, layout: nightly.Layout, spec: SeriesSpec = DEFAULT_SPEC):
    """A ``foreachBatch`` function that upserts the ingest dates of each micro-batch.

    If files of a date older than one already applied arrive, that date and
    every later applied date are replayed in order, so the result never
    depends on file arrival order. Replaying a micro-batch is idempotent.
    """

    def handle(micro: DataFrame, epoch_id: int) -> None:
        arrived = sorted(r[0] for r in micro.select("ingest_date").distinct().collect() if r[0] is not None)
        if not arrived:
            return
        done = _applied_through(spark, layout)
        high = max(arrived[-1], done) if done else arrived[-1]
        landed = bronze.partition_dates(spark, layout.bronze)
        dates = [d for d in landed if arrived[0] <= d <= high]
        apply_dates(spark, layout, dates, spec)
        write_text_file(spark, _applied_path(layout), json.dumps({"ingest_date": high.isoformat()}))
        newest = incremental.watermark(sinks.read_silver(layout.tables(spark)), spec).first()
        if newest is not None:
            sinks.write_mark(spark, layout.mark, newest["last_loaded"])

    return handle


def run_refine_stream(spark: SparkSession, layout: nightly.Layout, checkpoint: str,
                      spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Process every payload file landed so far, then stop (restartable)."""
    use_utc(spark)
    stream = (
        spark.readStream.schema(BRONZE_TEXT)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(layout.bronze)
    )
    query = (
        stream.select("ingest_date")
        .writeStream.foreachBatch(refine_micro_batch(spark, layout, spec))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads into the stored silver; returns final silver."""
    layout = nightly.new_layout(spark, "refine-stream")
    bronze.land_payloads(read_table(spark, tables_dir, "gauge_payloads"), layout.bronze)
    nightly.store_silver(spark, layout, read_table(spark, tables_dir, "silver_readings"))
    run_refine_stream(spark, layout, f"{layout.root}/_checkpoints/refine")
    return sinks.read_silver(layout.tables(spark))


# -- expected results in SQL (DuckDB) -----------------------------------------
# After the whole table has streamed, silver equals the ordered replay of
# every landed date.

REFINE_STREAM_SQL = nightly.REFINE_BACKFILL_SQL
