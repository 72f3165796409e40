"""Jobs on stored silver readings: gold, alerts, grids and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.functions import utc_date
from gaugekit.operators import cleaning, incremental, sequence, summaries
from gaugekit.plans import sql_parts as q
from gaugekit.settings import DEFAULT_SPEC
from gaugekit.sources import sinks
from gaugekit.sources.schemas import SILVER_COLUMNS
from gaugekit.sources.tables import read_table
from gaugekit.sources.versions import StoredTables
from gaugekit.sources.workspace import new_run_folder

ALERT_COLUMNS = ["station_id", "window_end", "stuck_value"]


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_readings").select(*SILVER_COLUMNS)


def filter_by_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured readings of quality exactly 'Good'; imputed ones left out."""
    return cleaning.measured_good(_silver(spark, tables_dir))


def gold_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole daily summary from silver and store it."""
    tables = StoredTables(spark, new_run_folder(spark, "gold"))
    tables.publish(tables.write("gold", summaries.daily_summary(_silver(spark, tables_dir))))
    return sinks.read_gold(tables)


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured completeness per station and day."""
    return summaries.daily_completeness(_silver(spark, tables_dir))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored span and completeness over it, per station."""
    return summaries.station_coverage(_silver(spark, tables_dir))


def flatline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that end 24 equal known readings of their station."""
    return sequence.flatline_alerts(_silver(spark, tables_dir)).select(*ALERT_COLUMNS)


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per station and stuck value: first, last and how many."""
    alerts = sequence.flatline_alerts(_silver(spark, tables_dir))
    return alerts.groupBy("station_id", "stuck_value").agg(
        F.min("window_end").alias("first_alert"),
        F.max("window_end").alias("last_alert"),
        F.count(F.lit(1)).alias("alert_rows"),
    )


def earliest_alert_of(alerts: DataFrame) -> DataFrame:
    """The alert with the smallest window end; station id breaks ties."""
    return alerts.orderBy("window_end", "station_id").limit(1).select(*ALERT_COLUMNS)


def earliest_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stuck-sensor alert in time, for investigation."""
    return earliest_alert_of(sequence.flatline_alerts(_silver(spark, tables_dir)))


def context_of(silver: DataFrame, earliest: DataFrame, hours: int = 7) -> DataFrame:
    """Readings of the alerting station from ``hours`` before the alert to it.

    ``earliest`` has at most one row, so broadcasting it is always safe.
    """
    e = earliest.select(
        F.col("station_id").alias("_s"),
        F.col("window_end").alias("_e"),
    )
    lo = F.col("_e") - F.expr(f"INTERVAL {int(hours)} HOURS")
    joined = silver.join(
        F.broadcast(e),
        (F.col("station_id") == F.col("_s")) & F.col("date_time").between(lo, F.col("_e")),
        "inner",
    )
    return joined.select(*SILVER_COLUMNS)


def alert_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven hours of stored readings up to the earliest alert."""
    silver = _silver(spark, tables_dir)
    return context_of(silver, earliest_alert_of(sequence.flatline_alerts(silver)))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stuck-sensor episodes: maximal runs of at least 24 equal readings."""
    return sequence.alert_episodes(_silver(spark, tables_dir))


def regular_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's readings on its full 15-minute grid."""
    return sequence.regular_grid(_silver(spark, tables_dir))


def grid_interpolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short gaps filled on the full grid, creating missing readings."""
    grid = sequence.regular_grid(_silver(spark, tables_dir), carry=("value",))
    filled = sequence.interpolate_gaps(grid, flag="filled")
    return filled.select("station_id", "date_time", "value", "present", "filled")


def grid_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completeness on the full grid, filled slots apart from measured ones."""
    grid = sequence.regular_grid(_silver(spark, tables_dir))
    return summaries.grid_daily_completeness(sequence.interpolate_gaps(grid, flag="filled"))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive known readings and whether fills bridge them."""
    return sequence.gap_report(_silver(spark, tables_dir))


def station_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health board per station, stuck-sensor alerts included."""
    silver = _silver(spark, tables_dir)
    return summaries.station_health_daily(silver, sequence.flatline_alerts(silver))


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile per station."""
    return summaries.approx_daily_quantiles(_silver(spark, tables_dir))


def ordered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored readings by time, then station (a total order)."""
    return _silver(spark, tables_dir).orderBy("date_time", "station_id")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored readings in time order, repeatably."""
    return _silver(spark, tables_dir).orderBy("date_time", "station_id").limit(n)


def per_measure_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One high-water mark per measure."""
    return summaries.per_measure_marks(_silver(spark, tables_dir))


def silver_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of stored silver; every rule appears."""
    return summaries.silver_expectations(_silver(spark, tables_dir))


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the next run's mark, from the newest stored reading time."""
    silver = _silver(spark, tables_dir)
    mark_path = new_run_folder(spark, "mark") + "/watermark.json"
    row = incremental.watermark(silver).first()
    if row is not None:
        sinks.write_mark(spark, mark_path, row["last_loaded"])
    return sinks.mark_frame(spark, mark_path)


def lookback_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure, the size of the next capped re-fetch from the mark."""
    silver = _silver(spark, tables_dir)
    since = silver.agg(
        F.date_sub(utc_date(F.max("date_time")), DEFAULT_SPEC.lookback_days)
    ).first()[0]
    return incremental.lookback_readings(silver, F.lit(since).cast("date"))


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the stored silver table on a first run, then scan it.

    Silver is kept in parts by UTC reading date, so that later upserts write
    only the days a batch touches.
    """
    tables = StoredTables(spark, new_run_folder(spark, "silver-table"))
    if not tables.has("silver"):
        tables.publish(sinks.silver_content(tables, _silver(spark, tables_dir)))
    return sinks.read_silver(tables)


def gold_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summary twice; the second replaces the first."""
    gold = summaries.daily_summary(_silver(spark, tables_dir))
    tables = StoredTables(spark, new_run_folder(spark, "gold-sink"))
    for _ in range(2):
        tables.publish(tables.write("gold", gold))
    return sinks.read_gold(tables)


# -- expected results in SQL (DuckDB) -----------------------------------------
# Plain SQL over the input tables stating what each job returns; the tests
# compare the jobs with it.

_S = q.SILVER
_KNOWN = f"SELECT station_id, date_time, value FROM ({_S}) WHERE value IS NOT NULL"
_ALERTS = q.flat_alerts(_S)
_EARLIEST = f"SELECT * FROM ({_ALERTS}) ORDER BY window_end, station_id LIMIT 1"
_RUNS = (
    "SELECT station_id, any_value(value) AS stuck_value, min(date_time) AS run_start, "
    "max(date_time) AS run_end, count(*) AS run_length FROM ("
    "SELECT *, sum(brk) OVER (PARTITION BY station_id ORDER BY date_time ROWS UNBOUNDED PRECEDING) AS grp FROM ("
    "SELECT *, CASE WHEN NOT isnan(value) AND value = lag(value) OVER (PARTITION BY station_id ORDER BY date_time) "
    f"THEN 0 ELSE 1 END AS brk FROM ({_KNOWN}))) GROUP BY station_id, grp"
)
_GRID = (
    "SELECT g.station_id, g.date_time, s.value, coalesce(s.is_imputed, false) AS is_imputed, "
    "s.station_id IS NOT NULL AS present FROM ("
    "SELECT station_id, f + to_seconds(k * 900) AS date_time FROM ("
    "SELECT station_id, f, unnest(range(0::BIGINT, CAST(floor((epoch(l) - epoch(f)) / 900) AS BIGINT) + 1)) AS k "
    f"FROM (SELECT station_id, min(date_time) AS f, max(date_time) AS l FROM ({_S}) GROUP BY 1))) g "
    f"LEFT JOIN ({_S}) s ON s.station_id = g.station_id AND s.date_time = g.date_time"
)

FILTER_BY_PROVENANCE_SQL = f"SELECT * FROM ({_S}) WHERE NOT is_imputed AND quality = 'Good'"
GOLD_REBUILD_SQL = q.daily(_S)
DAILY_COMPLETENESS_SQL = (
    "SELECT station_id, CAST(date_time AS DATE) AS date, "
    "count_if(value IS NOT NULL AND NOT is_imputed) AS measured_count, "
    f"{q.half_up('count_if(value IS NOT NULL AND NOT is_imputed)', '96', 3)} AS completeness "
    f"FROM ({_S}) GROUP BY 1, 2"
)
STATION_COVERAGE_SQL = (
    "SELECT station_id, first_time, last_time, rows, readings, imputed, expected, "
    f"{q.half_up('readings', 'expected', 4)} AS coverage FROM ("
    "SELECT station_id, min(date_time) AS first_time, max(date_time) AS last_time, count(*) AS rows, "
    "count(value) AS readings, count_if(is_imputed) AS imputed, "
    "CAST(floor((epoch(max(date_time)) - epoch(min(date_time))) / 900) AS BIGINT) + 1 AS expected "
    f"FROM ({_S}) GROUP BY 1)"
)
FLATLINE_ALERTS_SQL = _ALERTS
ALERT_SUMMARY_SQL = (
    "SELECT station_id, stuck_value, min(window_end) AS first_alert, max(window_end) AS last_alert, "
    f"count(*) AS alert_rows FROM ({_ALERTS}) GROUP BY 1, 2"
)
EARLIEST_ALERT_SQL = _EARLIEST
ALERT_CONTEXT_SQL = (
    f"SELECT s.* FROM ({_S}) s JOIN ({_EARLIEST}) e ON s.station_id = e.station_id "
    "AND s.date_time BETWEEN e.window_end - INTERVAL 7 HOUR AND e.window_end"
)
ALERT_EPISODES_SQL = (
    "SELECT station_id, stuck_value, run_start, run_end, run_length, run_length - 23 AS alert_rows "
    f"FROM ({_RUNS}) WHERE run_length >= 24 AND NOT isnan(stuck_value)"
)
REGULAR_GRID_SQL = _GRID
GRID_INTERPOLATE_SQL = (
    "SELECT station_id, date_time, value, present, filled FROM ("
    + q.interpolated(_GRID, flag="filled", cols="station_id, date_time, value, present")
    + ")"
)
_GRID_KINDS = q.interpolated(_GRID, flag="filled", cols="station_id, date_time, value, is_imputed")
GRID_DAILY_COMPLETENESS_SQL = f"""
SELECT station_id, date, slots, measured AS measured_count, filled AS filled_count, slots - measured - filled AS missing_count,
    {q.half_up('measured', '96', 3)} AS completeness, {q.half_up('filled', '96', 3)} AS filled_share
FROM (SELECT station_id, CAST(date_time AS DATE) AS date, count(*) AS slots,
    count_if(value IS NOT NULL AND NOT is_imputed AND NOT filled) AS measured,
    count_if(value IS NOT NULL AND (is_imputed OR filled)) AS filled FROM ({_GRID_KINDS}) GROUP BY 1, 2)
"""
GAP_REPORT_SQL = (
    "SELECT station_id, prev AS gap_start, date_time AS gap_end, "
    "CAST(floor(epoch(date_time) - epoch(prev)) AS BIGINT) AS gap_seconds, "
    "CAST(floor((epoch(date_time) - epoch(prev)) / 900) - 1 AS BIGINT) AS missing_slots, "
    "epoch(date_time) - epoch(prev) <= 4500 AS fillable FROM ("
    f"SELECT *, lag(date_time) OVER (PARTITION BY station_id ORDER BY date_time) AS prev FROM ({_KNOWN})) "
    "WHERE prev IS NOT NULL AND epoch(date_time) - epoch(prev) > 900"
)
STATION_HEALTH_DAILY_SQL = (
    "SELECT d.station_id, d.date, d.rows, d.null_values, d.completeness, d.imputed_count, "
    "coalesce(a.alerts, 0) AS alerts FROM ("
    "SELECT station_id, CAST(date_time AS DATE) AS date, count(*) AS rows, "
    "count_if(value IS NULL) AS null_values, "
    f"{q.half_up('count(value)', '96', 3)} AS completeness, count_if(is_imputed) AS imputed_count "
    f"FROM ({_S}) GROUP BY 1, 2) d LEFT JOIN ("
    f"SELECT station_id, CAST(window_end AS DATE) AS date, count(*) AS alerts FROM ({_ALERTS}) GROUP BY 1, 2) a "
    "ON a.station_id = d.station_id AND a.date = d.date"
)
ORDERED_READINGS_SQL = f"SELECT * FROM ({_S}) ORDER BY date_time, station_id"
PREVIEW_ROWS_SQL = f"SELECT * FROM ({_S}) ORDER BY date_time, station_id LIMIT 20"
PER_MEASURE_MARKS_SQL = (
    f"SELECT measure_id, {q.mark('max(date_time)')} AS last_loaded, count(*) AS rows "
    f"FROM ({_S}) WHERE measure_id IS NOT NULL GROUP BY 1"
)
SILVER_EXPECTATIONS_SQL = (
    "SELECT 'null_key' AS rule, count_if(station_id IS NULL OR date_time IS NULL) AS violations "
    f"FROM ({_S}) UNION ALL "
    "SELECT 'duplicate_key', coalesce(sum(n - 1), 0) FROM ("
    f"SELECT count(*) AS n FROM ({_S}) GROUP BY station_id, date_time) UNION ALL "
    f"SELECT 'imputed_without_value', count_if(is_imputed AND value IS NULL) FROM ({_S}) UNION ALL "
    "SELECT 'unknown_quality', count_if(quality IS NULL OR quality NOT IN "
    f"('Unchecked', 'Good', 'Estimated', 'Suspect')) FROM ({_S}) UNION ALL "
    "SELECT 'off_grid', count_if(epoch_us(date_time) % 900000000 <> 0) "
    f"FROM ({_S})"
)
ADVANCE_WATERMARK_SQL = (
    f"SELECT {q.mark('max(date_time)')} AS last_loaded FROM ({_S}) HAVING max(date_time) IS NOT NULL"
)
LOOKBACK_READINGS_SQL = (
    "WITH w AS (SELECT measure_id, date_time, row_number() OVER (PARTITION BY measure_id "
    f"ORDER BY date_time, station_id) AS rn FROM ({_S}) WHERE measure_id IS NOT NULL AND "
    f"CAST(date_time AS DATE) >= (SELECT CAST(max(date_time) AS DATE) - 35 FROM ({_S}))) "
    "SELECT measure_id, count(*) AS rows_in_window, least(count(*), 5000) AS rows_returned, "
    "count(*) > 5000 AS truncated, min(date_time) AS first_time, "
    "max(CASE WHEN rn <= 5000 THEN date_time END) AS last_returned_time FROM w GROUP BY 1"
)
SILVER_TABLE_SQL = _S
GOLD_SINK_SQL = q.daily(_S)
