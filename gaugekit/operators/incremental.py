"""Merging batches into stored readings, marks and re-fetch windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.functions import format_mark, parse_instant, utc_date
from gaugekit.settings import DEFAULT_SPEC, SeriesSpec


def upsert(target: DataFrame, batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Replace target rows whose key the batch has, insert new keys, keep the rest.

    A batch row wins unconditionally, even with a NULL value, and nothing
    is deleted. The batch must be unique and non-NULL on the keys, which
    makes the merge idempotent: applying the same batch again changes
    nothing.
    """
    keys = keys or ["station_id", "date_time"]
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def compare_replay(first: DataFrame, second: DataFrame) -> DataFrame:
    """Row counts of two merge results and their multiset difference.

    The three counts come from one aggregate over a labelled union, so no
    join of single-row results is needed.
    """
    differing = first.exceptAll(second).unionByName(second.exceptAll(first))
    tagged = (
        first.select(F.lit("first").alias("_part"))
        .unionByName(second.select(F.lit("second").alias("_part")))
        .unionByName(differing.select(F.lit("differing").alias("_part")))
    )
    return tagged.agg(
        F.count_if(F.col("_part") == "first").alias("rows_after_first"),
        F.count_if(F.col("_part") == "second").alias("rows_after_second"),
        F.count_if(F.col("_part") == "differing").alias("rows_differing"),
    )


def watermark(silver: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The next run's high-water mark: newest stored reading time, in UTC.

    No row when silver holds no reading, so a stored mark stays unchanged.
    """
    newest = silver.agg(F.max(spec.time).alias("_max"))
    return newest.where(F.col("_max").isNotNull()).select(format_mark(F.col("_max")).alias("last_loaded"))


def lookback_since(mark_text, spec: SeriesSpec = DEFAULT_SPEC):
    """Inclusive lower date bound of the re-fetch: the mark's date minus N days."""
    return F.date_sub(utc_date(parse_instant(mark_text)), spec.lookback_days)


def lookback_window(runs: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """For each run, the first date its re-fetch asks for."""
    return runs.select("run_id", "mark_read", lookback_since(F.col("mark_read"), spec).alias("since_date"))


def lookback_readings(silver: DataFrame, since, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per measure, what a capped re-fetch from ``since`` would return.

    Where a measure has more readings than the cap, counts per day tell which
    day holds the last returned one, and only that day's readings are ranked.
    """
    t = F.col(spec.time)
    window_rows = silver.where(F.col("measure_id").isNotNull() & (utc_date(t) >= since)).withColumn("_day", utc_date(t))
    days = window_rows.groupBy("measure_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_first"), F.max(t).alias("_last"))
    so_far = Window.partitionBy("measure_id").orderBy("_day")
    cut = days.withColumn("_place", F.lit(spec.fetch_cap) - F.sum("_n").over(so_far) + F.col("_n")).where((F.col("_place") > 0) & (F.col("_place") < F.col("_n")))
    in_day = Window.partitionBy("measure_id", "_day").orderBy(t.asc(), F.col("station_id").asc())
    last = (
        window_rows.join(cut.select("measure_id", "_day", "_place"), ["measure_id", "_day"])
        .withColumn("_rank", F.row_number().over(in_day))
        .where(F.col("_rank") == F.col("_place"))
        .select("measure_id", t.alias("_cut_at"))
    )
    ended = F.when(F.col("_through") <= spec.fetch_cap, F.col("_last"))
    counts = days.withColumn("_through", F.sum("_n").over(so_far)).groupBy("measure_id").agg(
        F.sum("_n").alias("rows_in_window"), F.min("_first").alias("first_time"), F.max(ended).alias("_whole_days_end")
    )
    return counts.join(last, on="measure_id", how="left").select(
        "measure_id",
        "rows_in_window",
        F.least(F.col("rows_in_window"), F.lit(spec.fetch_cap)).cast("bigint").alias("rows_returned"),
        (F.col("rows_in_window") > spec.fetch_cap).alias("truncated"),
        "first_time",
        F.coalesce("_cut_at", "_whole_days_end").alias("last_returned_time"),
    )


def request_plan(measures: DataFrame, silver: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The next night's requests for every measure, each from the measure's own mark.

    A response holds the oldest readings from its date on, up to the cap. Further requests therefore
    start as many whole days later as surely fit into one response, until the newest stored day. A
    measure without a mark is asked for from the earliest stored day. No requests without any silver.
    """
    days = utc_date(F.col(spec.time))
    oldest, newest = silver.agg(F.min(days), F.max(days)).first()
    marks = silver.where(F.col("measure_id").isNotNull()).groupBy(F.col("measure_id").alias("measure_url")).agg(F.max(spec.time).alias("_mark"))
    first = F.coalesce(F.date_sub(utc_date(F.col("_mark")), spec.lookback_days), F.lit(oldest))
    step = F.make_dt_interval(F.lit(spec.fetch_cap // spec.readings_per_day))
    asked = measures.select("measure_url").distinct().where(F.lit(newest is not None)).join(marks, "measure_url", "left")
    requests = asked.select("measure_url", format_mark(F.col("_mark")).alias("last_loaded"), F.posexplode(F.sequence(first, F.lit(newest).cast("date"), step)).alias("_no", "since_date"))
    url = F.concat("measure_url", F.lit("/readings.json?mineq-date="), F.date_format("since_date", "yyyy-MM-dd"), F.lit(f"&_limit={spec.fetch_cap}"))
    return requests.select("measure_url", (F.col("_no") + 1).alias("request_no"), "last_loaded", "since_date", url.alias("request_url"))
