"""Per-series sequence work that stays parallel for very long series.

A window partitioned by station alone would put a whole station in one
task, and one busy station may hold a large share of all rows. Every
operator here therefore partitions by (series key, time bucket) instead:

* Gap filling needs only known readings within ``max_anchor_gap_seconds``
  of a row, so each bucket also receives a thin halo of known readings from
  the edges of its neighbours. The result is exact.
* Runs of equal values and "previous reading" links can reach back without
  bound, so each bucket is first processed locally and then corrected with
  a carry computed on a small per-bucket summary (one row per series and
  bucket, ordered by bucket). That summary is the only sequential step and
  is a few hundred times smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.settings import DEFAULT_SPEC, SeriesSpec

_US = 1_000_000


def _micros(spec: SeriesSpec) -> Column:
    return F.unix_micros(F.col(spec.time))


def time_bucket(spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """Index of the fixed-width UTC time bucket that holds a reading."""
    return F.floor(_micros(spec) / F.lit(spec.bucket_seconds * _US))


def _known(value: Column) -> Column:
    return value.isNotNull()


def interpolate_gaps(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC,
                     flag: str = "is_imputed") -> DataFrame:
    """Fill NULL values inside short gaps by time-weighted interpolation.

    For a NULL reading at ``t`` with nearest known neighbours ``(t0, v0)``
    and ``(t1, v1)`` of the same series, the value becomes
    ``v0 + (t - t0) / (t1 - t0) * (v1 - v0)`` when ``t1 - t0`` is at most
    ``spec.max_anchor_gap_seconds``; ``flag`` marks filled rows. Missing rows
    count toward the gap because it is measured in time. No row is added or
    removed and other columns are untouched. The input must be unique on
    (key, time).
    """
    key, t, v = list(spec.key), spec.time, spec.value
    width = spec.bucket_seconds * _US
    reach = spec.max_anchor_gap_seconds * _US
    bucket = time_bucket(spec)

    # Every row goes to its own bucket; a known reading near a bucket edge
    # is also copied into the neighbouring bucket as an anchor. One explode
    # keeps this a single pass over the input.
    now_us = _micros(spec)
    start_of = bucket * F.lit(width)
    known = _known(F.col(v))
    targets = F.array_compact(
        F.array(
            F.struct(bucket.alias("w"), F.lit(True).alias("home")),
            F.when(known & (now_us - start_of <= F.lit(reach)), F.struct((bucket - 1).alias("w"), F.lit(False).alias("home"))),
            F.when(known & (start_of + F.lit(width) - now_us <= F.lit(reach)), F.struct((bucket + 1).alias("w"), F.lit(False).alias("home"))),
        )
    )
    framed = (
        readings.withColumn("_to", F.explode(targets))
        .withColumn("_win", F.col("_to.w"))
        .withColumn("_home", F.col("_to.home"))
        .drop("_to")
    )

    w = Window.partitionBy(*key, "_win").orderBy(F.col(t), F.col("_home"))
    known = f"CASE WHEN `{v}` IS NOT NULL THEN named_struct('t', unix_micros(`{t}`), 'v', `{v}`) END"
    framed = framed.withColumn("_prev", F.expr(f"lag({known}) IGNORE NULLS").over(w)).withColumn(
        "_next", F.expr(f"lead({known}) IGNORE NULLS").over(w)
    )
    t0, v0 = F.col("_prev.t"), F.col("_prev.v")
    t1, v1 = F.col("_next.t"), F.col("_next.v")
    now = _micros(spec)
    fill = (
        F.col(v).isNull()
        & F.col("_prev").isNotNull()
        & F.col("_next").isNotNull()
        & ((t1 - t0) <= F.lit(reach))
    )
    share = (now - t0).cast("double") / (t1 - t0).cast("double")
    filled = v0 + share * (v1 - v0)
    out_cols = [c for c in readings.columns if c != flag]
    return (
        framed.where(F.col("_home"))
        .withColumn("_fill", F.coalesce(fill, F.lit(False)))
        .withColumn(v, F.when(F.col("_fill"), filled).otherwise(F.col(v)))
        .withColumnRenamed("_fill", flag)
        .select(*out_cols, flag)
    )


def sequence_context(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Known readings of each series with their place in the whole series.

    Adds, for every row with a non-NULL value (in time order per key):

    * ``seq_index``: 1-based position among the series' known readings;
    * ``prev_time`` and ``prev_value``: the previous known reading;
    * ``run_start``: time of the first reading of the maximal run of
      exactly equal values the row belongs to, and ``run_pos``, the row's
      1-based position in that run. NaN never equals anything, so it
      always starts a run of its own.

    Each (key, bucket) is ordered locally; a summary with one row per key
    and bucket supplies the offset, the last value before the bucket and
    the run carried in from earlier buckets.
    """
    key, t, v = list(spec.key), spec.time, spec.value
    known = readings.where(_known(F.col(v))).select(*key, t, v).withColumn("_b", time_bucket(spec))
    w = Window.partitionBy(*key, "_b").orderBy(t)
    prev_v = F.lag(v).over(w)
    local = (
        known.withColumn("_i", F.row_number().over(w))
        .withColumn("_lt", F.lag(t).over(w))
        .withColumn("_lv", prev_v)
    )
    breaks = (F.col("_i") > 1) & (
        F.isnan(F.col(v)) | F.isnan(F.col("_lv")) | (F.col(v) != F.col("_lv"))
    )
    start_struct = F.struct(F.col("_i").alias("i"), F.col(t).alias("t"))
    local = local.withColumn("_brk", breaks).withColumn(
        "_lc",
        F.last(F.when(F.col("_brk"), start_struct), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )

    summary = local.groupBy(*key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(v, "_i").alias("_first_v"),
        F.max_by(v, "_i").alias("_last_v"),
        F.min(t).alias("_first_t"),
        F.max(t).alias("_last_t"),
        F.max(F.when(F.col("_brk"), start_struct)).alias("_last_brk"),
    )
    ws = Window.partitionBy(*key).orderBy("_b")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint"))
        .withColumn("_pv", F.lag("_last_v").over(ws))
        .withColumn("_pt", F.lag("_last_t").over(ws))
    )
    first_breaks = (
        F.col("_pt").isNull()
        | F.isnan(F.col("_first_v"))
        | F.isnan(F.col("_pv"))
        | (F.col("_first_v") != F.col("_pv"))
    )
    summary = summary.withColumn("_fb", first_breaks)
    bucket_last_start = F.when(
        F.col("_last_brk").isNotNull(),
        F.struct((F.col("_off") + F.col("_last_brk.i")).alias("i"), F.col("_last_brk.t").alias("t")),
    ).when(F.col("_fb"), F.struct((F.col("_off") + 1).alias("i"), F.col("_first_t").alias("t")))
    summary = summary.withColumn("_bls", bucket_last_start).withColumn(
        "_carry", F.last("_bls", ignorenulls=True).over(before)
    )
    # Readings in well compressed files look small enough to broadcast, which would
    # bring all of them to the driver. They are dealt out by bucket already.
    joined = local.join(
        summary.select(*key, "_b", "_off", "_pv", "_pt", "_fb", "_first_t", "_carry").hint("merge"),
        on=[*key, "_b"],
        how="inner",
    )
    start = (
        F.when(
            F.col("_lc").isNotNull(),
            F.struct((F.col("_off") + F.col("_lc.i")).alias("i"), F.col("_lc.t").alias("t")),
        )
        .when(F.col("_fb"), F.struct((F.col("_off") + 1).alias("i"), F.col("_first_t").alias("t")))
        .otherwise(F.col("_carry"))
    )
    idx = F.col("_off") + F.col("_i")
    first_in_bucket = F.col("_i") == 1
    return joined.select(
        *key,
        t,
        v,
        idx.alias("seq_index"),
        F.when(first_in_bucket, F.col("_pt")).otherwise(F.col("_lt")).alias("prev_time"),
        F.when(first_in_bucket, F.col("_pv")).otherwise(F.col("_lv")).alias("prev_value"),
        start.getField("t").alias("run_start"),
        (idx - start.getField("i") + 1).alias("run_pos"),
    )


def flatline_alerts(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Readings that end a run of ``flatline_length`` equal known readings.

    NULL values are skipped and missing times do not break a run, so a run
    of N equal readings gives N - (length - 1) alerts. Equality is exact.
    """
    ctx = sequence_context(readings, spec)
    return ctx.where(
        (F.col("run_pos") >= spec.flatline_length) & ~F.isnan(F.col(spec.value))
    ).select(
        *spec.key,
        F.col(spec.time).alias("window_end"),
        F.col(spec.value).alias("stuck_value"),
        "run_start",
    )


def alert_reach(day_counts: DataFrame, changed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Which days of which series new readings can change alerts on, and which readings decide these.

    ``day_counts`` has the known readings of every series and ``day``, ``changed`` the series and days
    that got new or revised readings. An alert depends on the ``flatline_length`` known readings up to
    it. So a day is ``affected`` if fewer than that lie between a changed day and it, and needed as
    context if fewer lie between it and an affected day. Other days are left out of the result.
    """
    others = spec.flatline_length - 1
    flagged = day_counts.join(changed.select(*spec.key, "day").distinct().withColumn("_changed", F.lit(True)), [*spec.key, "day"], "left")
    by_day = Window.partitionBy(*spec.key).orderBy("day")
    summed = flagged.withColumn("_through", F.sum("known").over(by_day)).withColumn("_before", F.col("_through") - F.col("known"))
    last_changed = F.last(F.when(F.col("_changed"), F.col("_through")), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    reached = summed.withColumn("affected", F.col("_changed").isNotNull() | F.coalesce(F.col("_before") - last_changed < others, F.lit(False)))
    next_affected = F.first(F.when(F.col("affected"), F.col("_before")), ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    needed = F.col("affected") | F.coalesce(next_affected - F.col("_through") < others, F.lit(False))
    return reached.withColumn("_needed", needed).where("_needed").select(*spec.key, "day", "affected")


def alert_episodes(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Maximal runs of equal known readings long enough to raise alerts.

    Alerts are grouped by the start of their run, which keeps separate
    episodes with the same value apart. The grouping is a plain aggregate
    with map-side combining, so even a very long run is no single task.
    """
    alerts = flatline_alerts(readings, spec)
    extra = spec.flatline_length - 1
    return alerts.groupBy(*spec.key, "run_start").agg(
        F.first("stuck_value").alias("stuck_value"),
        F.max("window_end").alias("run_end"),
        F.count(F.lit(1)).alias("alert_rows"),
    ).select(
        *spec.key,
        "stuck_value",
        "run_start",
        "run_end",
        (F.col("alert_rows") + extra).alias("run_length"),
        "alert_rows",
    )


def gap_report(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Every gap longer than one cadence between consecutive known readings."""
    ctx = sequence_context(readings, spec)
    secs = (F.unix_micros(F.col(spec.time)) - F.unix_micros(F.col("prev_time"))) / F.lit(_US)
    gaps = ctx.where(F.col("prev_time").isNotNull()).withColumn("_gap", secs)
    gaps = gaps.where(F.col("_gap") > spec.cadence_seconds)
    return gaps.select(
        *spec.key,
        F.col("prev_time").alias("gap_start"),
        F.col(spec.time).alias("gap_end"),
        F.floor("_gap").cast("bigint").alias("gap_seconds"),
        (F.floor(F.col("_gap") / spec.cadence_seconds) - 1).cast("bigint").alias("missing_slots"),
        (F.col("_gap") <= spec.max_anchor_gap_seconds).alias("fillable"),
    )


def regular_grid(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC,
                 carry: tuple[str, ...] = ("value", "is_imputed")) -> DataFrame:
    """Each series laid on its full cadence grid from first to last reading.

    Grid times are ``first + k * cadence``. A grid row is ``present`` when a
    reading has exactly that time, and then carries its columns; readings
    off the grid are dropped. The grid is generated per series and bucket
    of slots, so no single row ever holds a whole series' grid.
    """
    key, t = list(spec.key), spec.time
    step = spec.cadence_seconds
    per_chunk = max(1, spec.bucket_seconds // step)
    spans = readings.groupBy(*key).agg(
        F.unix_micros(F.min(t)).alias("_first"),
        F.unix_micros(F.max(t)).alias("_last"),
    ).withColumn("_slots", F.floor((F.col("_last") - F.col("_first")) / F.lit(step * _US)) + 1)
    chunks = spans.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_slots") - 1) / per_chunk).cast("bigint"))),
    ).repartition(*key, "_chunk")
    lo = F.col("_chunk") * per_chunk
    hi = F.least(lo + per_chunk, F.col("_slots")) - 1
    grid = chunks.withColumn("_k", F.explode(F.sequence(lo, hi))).select(
        *key,
        F.timestamp_micros(F.col("_first") + F.col("_k") * F.lit(step * _US)).alias(t),
    )
    stored = readings.select(*key, t, *carry).withColumn("present", F.lit(True))
    laid = grid.join(stored, on=[*key, t], how="left")
    cols = [*key, t]
    for c in carry:
        if c == "is_imputed":
            cols.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.coalesce(F.col("present"), F.lit(False)).alias("present"))
    return laid.select(*cols)
