"""Daily and per-station summaries of readings, and feed profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugekit.functions import format_mark, utc_date
from gaugekit.settings import DEFAULT_SPEC, SILVER_QUALITY_LABELS, SeriesSpec


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half up, computed in decimals.

    Decimal arithmetic keeps exact halves exact, so 6 / 96 = 0.0625 rounds
    to 0.063 rather than depending on binary floating point.
    """
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), scale).cast("double")


def daily_summary(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series and UTC day: min, max, mean, counts and completeness.

    Statistics are over non-NULL values, imputed ones included; an all-NULL
    day has NULL statistics and a count of 0. Completeness is the count over
    the expected readings per day, rounded half up to 3 places, not capped.
    """
    v = F.col(spec.value)
    daily = readings.groupBy(*spec.key, utc_date(F.col(spec.time)).alias("date")).agg(
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.count(v).alias("reading_count"),
        F.count_if(F.coalesce(F.col("is_imputed"), F.lit(False))).alias("imputed_count"),
    )
    return daily.withColumn(
        "completeness", ratio_half_up(F.col("reading_count"), F.lit(spec.readings_per_day), 3)
    )


def daily_completeness(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series and day, completeness of measured (not imputed) values."""
    measured = F.col(spec.value).isNotNull() & ~F.coalesce(F.col("is_imputed"), F.lit(False))
    daily = readings.groupBy(*spec.key, utc_date(F.col(spec.time)).alias("date")).agg(
        F.count_if(measured).alias("measured_count")
    )
    return daily.withColumn(
        "completeness", ratio_half_up(F.col("measured_count"), F.lit(spec.readings_per_day), 3)
    )


def grid_daily_completeness(grid: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series and day of a filled grid, how many slots were measured, filled or are missing.

    ``grid`` has one row per slot with value, is_imputed and ``filled``. A day without any reading
    inside a series' span appears too.
    """
    known = F.col(spec.value).isNotNull()
    filled = F.col("filled") | F.col("is_imputed")
    daily = grid.groupBy(*spec.key, utc_date(F.col(spec.time)).alias("date")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(known & ~filled).alias("measured_count"),
        F.count_if(known & filled).alias("filled_count"),
        F.count_if(~known).alias("missing_count"),
    )
    share = lambda column: ratio_half_up(F.col(column), F.lit(spec.readings_per_day), 3)
    return daily.withColumn("completeness", share("measured_count")).withColumn("filled_share", share("filled_count"))


def station_coverage(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: stored span, counts and coverage of the expected grid."""
    t = F.col(spec.time)
    spans = readings.groupBy(*spec.key).agg(
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count(spec.value).alias("readings"),
        F.count_if(F.coalesce(F.col("is_imputed"), F.lit(False))).alias("imputed"),
    )
    span_us = F.unix_micros(F.col("last_time")) - F.unix_micros(F.col("first_time"))
    expected = (F.floor(span_us / F.lit(spec.cadence_seconds * 1_000_000)) + 1).cast("bigint")
    return spans.withColumn("expected", expected).withColumn(
        "coverage", ratio_half_up(F.col("readings"), F.col("expected"), 4)
    )


def station_health_daily(readings: DataFrame, alerts: DataFrame,
                         spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily board: rows, NULL values, completeness, imputed rows, alerts."""
    day = utc_date(F.col(spec.time)).alias("date")
    board = readings.groupBy(*spec.key, day).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.value).isNull()).alias("null_values"),
        F.count(spec.value).alias("_readings"),
        F.count_if(F.coalesce(F.col("is_imputed"), F.lit(False))).alias("imputed_count"),
    )
    per_day = alerts.groupBy(*spec.key, utc_date(F.col("window_end")).alias("date")).agg(
        F.count(F.lit(1)).alias("alerts")
    )
    return (
        board.join(per_day, on=[*spec.key, "date"], how="left")
        .select(
            *spec.key,
            "date",
            "rows",
            "null_values",
            ratio_half_up(F.col("_readings"), F.lit(spec.readings_per_day), 3).alias("completeness"),
            "imputed_count",
            F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        )
    )


def approx_daily_quantiles(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile per series.

    ``percentile_approx`` keeps a bounded sketch per group, merged map side,
    so its rank error stays within 1 / accuracy of the day's count.
    """
    v = F.col(spec.value)
    known = readings.where(v.isNotNull())
    q = known.groupBy(*spec.key, utc_date(F.col(spec.time)).alias("date")).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(*spec.key, "date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_reporting(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ingest date: exact rows and an estimate of distinct stations."""
    return feed.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("station_id", rsd).cast("bigint").alias("stations"),
    )


def daily_row_counts(readings: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Rows per UTC day of the reading time; NULL times form their own row."""
    return readings.groupBy(utc_date(F.col(time_col)).alias("date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per ingest date and reason, with distinct deliveries."""
    return rejected.groupBy("ingest_date", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("payload_id", "item_pos").alias("distinct_rows"),
    )


def revision_report(valid: DataFrame) -> DataFrame:
    """Readings delivered on two or more ingest dates, first and last copy.

    Deliveries are ordered by (ingest_date, payload_id, item_pos); repeated
    copies of one delivery count once. Rows are dealt out by reading first, so
    that no task sorts a whole input split.
    """
    order = F.struct("ingest_date", "payload_id", "item_pos")
    shown = F.struct("value", "quality")
    rows = valid.where(F.col("measure_id").isNotNull()).repartition("measure_id", "date_time")
    agg = rows.groupBy("measure_id", "date_time").agg(
        F.count_distinct("payload_id", "item_pos").alias("deliveries"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
        F.min_by(shown, order).alias("_first"),
        F.max_by(shown, order).alias("_last"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    return agg.where(F.col("first_ingest_date") < F.col("last_ingest_date")).select(
        "measure_id",
        "date_time",
        "deliveries",
        "first_ingest_date",
        "last_ingest_date",
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"),
        F.col("_first.quality").alias("first_quality"),
        F.col("_last.quality").alias("last_quality"),
        F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("value_changed"),
    )


def lag_days(time_col: str = "date_time") -> Column:
    """Whole days from the reading's UTC date to its ingest date."""
    return F.datediff(F.col("ingest_date"), utc_date(F.col(time_col))).cast("int")


def ingest_lag_profile(valid: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and distinct stations by delivery lag in days."""
    prof = valid.groupBy(lag_days().alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
    )
    return prof.withColumn("beyond_lookback", F.col("lag_days") > spec.lookback_days)


def beyond_lookback_rows(valid: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Deliveries that arrived after the re-fetch window had passed them."""
    late = valid.withColumn("lag_days", lag_days()).where(F.col("lag_days") > spec.lookback_days)
    return late.dropDuplicates(["payload_id", "item_pos"]).select(
        "payload_id", "item_pos", "station_id", "measure_id", "date_time", "ingest_date", "lag_days"
    )


def per_measure_marks(silver: DataFrame) -> DataFrame:
    """One high-water mark per measure, so lagging measures are not skipped."""
    return silver.where(F.col("measure_id").isNotNull()).groupBy("measure_id").agg(
        format_mark(F.max("date_time")).alias("last_loaded"),
        F.count(F.lit(1)).alias("rows"),
    )


def silver_expectations(silver: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Violations of the stored-silver rules, one row per rule.

    Four rules come from one pass of conditional counts; repeated keys need
    a grouping by key, whose partial aggregation runs map side.
    """
    grid_us = spec.cadence_seconds * 1_000_000
    row_rules = silver.agg(
        F.count_if(F.col("station_id").isNull() | F.col("date_time").isNull()).alias("null_key"),
        F.count_if(F.col("is_imputed") & F.col("value").isNull()).alias("imputed_without_value"),
        F.count_if(
            F.col("quality").isNull() | ~F.col("quality").isin(*SILVER_QUALITY_LABELS)
        ).alias("unknown_quality"),
        F.count_if(F.pmod(F.unix_micros(F.col("date_time")), F.lit(grid_us)) != 0).alias("off_grid"),
    )
    dupes = (
        silver.groupBy("station_id", "date_time")
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_key"))
    )
    row_long = row_rules.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                    for r in ("null_key", "imputed_without_value", "unknown_quality", "off_grid")
                ]
            )
        ).alias("r")
    ).select("r.*")
    dup_long = dupes.select(F.lit("duplicate_key").alias("rule"), F.col("duplicate_key").cast("bigint").alias("violations"))
    return row_long.unionByName(dup_long)
