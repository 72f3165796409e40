"""Jobs on the flat text feed (``raw_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugekit.operators import cleaning, history, sequence, summaries
from gaugekit.operators.cleaning import DEDUP_COLUMNS, TYPED_COLUMNS
from gaugekit.settings import SeriesSpec
from gaugekit.plans import sql_parts as q
from gaugekit.sources.schemas import SILVER_COLUMNS
from gaugekit.sources.tables import read_table, spread


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_readings")


def typed_feed(spark: SparkSession, tables_dir: str, keep_raw_time: bool = False) -> DataFrame:
    return cleaning.conform_schema(spread(_feed(spark, tables_dir)), keep_raw_time=keep_raw_time)


def refine_feed(feed: DataFrame) -> DataFrame:
    """Cast, keep valid rows, resolve revisions and fill short gaps."""
    latest = cleaning.latest_valid(cleaning.conform_schema(spread(feed))).select(*DEDUP_COLUMNS)
    return sequence.interpolate_gaps(latest.drop("ingest_date")).select(*SILVER_COLUMNS)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed typed: strict timestamps and finite doubles, lineage kept."""
    return typed_feed(spark, tables_dir).select(*TYPED_COLUMNS)


def split_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows with both a station and a time."""
    return cleaning.split_valid(typed_feed(spark, tables_dir)).select(*TYPED_COLUMNS)


QUARANTINED_FEED_COLUMNS = [
    "payload_id", "item_pos", "ingest_date", "station_id", "measure_id",
    "raw_date_time", "value", "quality", "reason",
]


def split_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows without a station or a readable time, with reasons."""
    typed = typed_feed(spark, tables_dir, keep_raw_time=True)
    return cleaning.split_quarantined(typed).select(*QUARANTINED_FEED_COLUMNS)


def dedup_prefer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per station and time, a delivered value first."""
    valid = cleaning.split_valid(typed_feed(spark, tables_dir))
    return cleaning.dedup_prefer_value(valid).select(*DEDUP_COLUMNS)


def dedup_latest_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per station and time, the newest delivery first."""
    return cleaning.latest_valid(typed_feed(spark, tables_dir)).select(*DEDUP_COLUMNS)


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved feed with short gaps filled and flagged."""
    return refine_feed(_feed(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the refined feed: daily statistics and completeness."""
    return summaries.daily_summary(refine_feed(_feed(spark, tables_dir)))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed rows per ingest date and reason."""
    typed = typed_feed(spark, tables_dir)
    return summaries.quarantine_summary(cleaning.split_quarantined(typed))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings published on more than one ingest date."""
    return summaries.revision_report(cleaning.split_valid(typed_feed(spark, tables_dir)))


def ingest_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after its time each reading arrives."""
    valid = cleaning.split_valid(typed_feed(spark, tables_dir))
    return summaries.ingest_lag_profile(valid).select("lag_days", "rows", "stations", "beyond_lookback")


def beyond_lookback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that came later than the re-fetch window reaches."""
    return summaries.beyond_lookback_rows(cleaning.split_valid(typed_feed(spark, tables_dir)))


def approx_distinct_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per ingest date."""
    return summaries.approx_distinct_reporting(_feed(spark, tables_dir)).select("ingest_date", "rows", "stations")


# -- series per measure -------------------------------------------------------
# Stored silver keeps one row per station and time, so a station's level and
# flow overwrite each other there. These jobs refine the flat feed with the
# measure as the series key, so each measure is cleaned, filled and checked
# on its own.

BY_MEASURE = SeriesSpec(key=("measure_id",))


def refine_feed_by_measure(feed: DataFrame, spec: SeriesSpec = BY_MEASURE) -> DataFrame:
    """Valid readings with a measure, newest delivery per measure and time, filled."""
    typed = cleaning.conform_schema(spread(feed))
    measured = typed.where(F.col("measure_id").isNotNull())
    latest = cleaning.latest_valid(measured, spec).select(*DEDUP_COLUMNS)
    return sequence.interpolate_gaps(latest.drop("ingest_date"), spec).select(*SILVER_COLUMNS)


def measure_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics and completeness per measure rather than per station."""
    refined = refine_feed_by_measure(_feed(spark, tables_dir))
    return summaries.daily_summary(refined, BY_MEASURE)


def measure_flatline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stuck-sensor alerts per measure on the refined feed."""
    refined = refine_feed_by_measure(_feed(spark, tables_dir))
    return sequence.flatline_alerts(refined, BY_MEASURE).select("measure_id", "window_end", "stuck_value")


def reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each measure's readings and the nights it was valid for."""
    return history.reading_versions(cleaning.split_valid(typed_feed(spark, tables_dir)))


def level_flow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and flow of each station side by side."""
    return history.level_and_flow(cleaning.split_valid(typed_feed(spark, tables_dir)))


def annual_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest checked reading of each measure and year, for flood statistics."""
    return history.annual_maxima(cleaning.split_valid(typed_feed(spark, tables_dir)))


# -- expected results in SQL (DuckDB) -----------------------------------------
# Plain SQL over the input tables stating what each job returns; the tests
# compare the jobs with it.

_TYPED = q.typed_feed()
_VALID = f"SELECT * FROM ({_TYPED}) WHERE station_id IS NOT NULL AND date_time IS NOT NULL"
_LATEST = (
    f"SELECT station_id, measure_id, date_time, value, quality, ingest_date FROM ({_VALID}) "
    f"QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY {q.LATEST_ORDER}) = 1"
)
_FILLED = q.interpolated(_LATEST)

CONFORM_SCHEMA_SQL = (
    "SELECT payload_id, item_pos, ingest_date, station_id, measure_id, date_time, value, quality "
    f"FROM ({_TYPED})"
)
SPLIT_VALID_SQL = (
    "SELECT payload_id, item_pos, ingest_date, station_id, measure_id, date_time, value, quality "
    f"FROM ({_VALID})"
)
SPLIT_QUARANTINED_SQL = (
    "SELECT payload_id, item_pos, ingest_date, station_id, measure_id, raw_date_time, value, quality, "
    f"{q.REASON} AS reason FROM ({_TYPED}) WHERE station_id IS NULL OR date_time IS NULL"
)
DEDUP_PREFER_VALUE_SQL = (
    f"SELECT station_id, measure_id, date_time, value, quality, ingest_date FROM ({_VALID}) "
    f"QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY {q.PREFER_VALUE_ORDER}) = 1"
)
DEDUP_LATEST_INGEST_SQL = _LATEST
INTERPOLATE_GAPS_SQL = _FILLED
DAILY_SUMMARY_SQL = q.daily(_FILLED)
QUARANTINE_SUMMARY_SQL = (
    f"SELECT ingest_date, {q.REASON} AS reason, count(*) AS rows, "
    "count(DISTINCT (payload_id, item_pos)) AS distinct_rows "
    f"FROM ({_TYPED}) WHERE station_id IS NULL OR date_time IS NULL GROUP BY 1, 2"
)
REVISION_REPORT_SQL = (
    "SELECT measure_id, date_time, count(DISTINCT (payload_id, item_pos)) AS deliveries, "
    "min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date, "
    "arg_min({'v': value, 'q': quality}, (ingest_date, payload_id, item_pos)).v AS first_value, "
    "arg_max({'v': value, 'q': quality}, (ingest_date, payload_id, item_pos)).v AS last_value, "
    "arg_min({'v': value, 'q': quality}, (ingest_date, payload_id, item_pos)).q AS first_quality, "
    "arg_max({'v': value, 'q': quality}, (ingest_date, payload_id, item_pos)).q AS last_quality, "
    "coalesce(min(value) <> max(value), false) AS value_changed "
    f"FROM ({_VALID}) WHERE measure_id IS NOT NULL GROUP BY 1, 2 "
    "HAVING count(DISTINCT ingest_date) >= 2"
)
INGEST_LAG_PROFILE_SQL = (
    "SELECT CAST(date_diff('day', CAST(date_time AS DATE), ingest_date) AS INT) AS lag_days, "
    "count(*) AS rows, count(DISTINCT station_id) AS stations, "
    "date_diff('day', CAST(date_time AS DATE), ingest_date) > 35 AS beyond_lookback "
    f"FROM ({_VALID}) GROUP BY 1, 4"
)
BEYOND_LOOKBACK_ROWS_SQL = (
    "SELECT DISTINCT payload_id, item_pos, station_id, measure_id, date_time, ingest_date, "
    "CAST(date_diff('day', CAST(date_time AS DATE), ingest_date) AS INT) AS lag_days "
    f"FROM ({_VALID}) WHERE date_diff('day', CAST(date_time AS DATE), ingest_date) > 35"
)

_BY_MEASURE_LATEST = (
    f"SELECT station_id, measure_id, date_time, value, quality, ingest_date FROM ({_VALID}) "
    "WHERE measure_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY measure_id, date_time "
    f"ORDER BY {q.LATEST_ORDER}) = 1"
)
_BY_MEASURE_FILLED = q.interpolated(_BY_MEASURE_LATEST, keys="measure_id")
MEASURE_DAILY_SUMMARY_SQL = (
    "SELECT measure_id, CAST(date_time AS DATE) AS date, min(value) AS min_value, "
    "max(value) AS max_value, avg(value) AS mean_value, count(value) AS reading_count, "
    f"count_if(is_imputed) AS imputed_count, {q.half_up('count(value)', '96', 3)} AS completeness "
    f"FROM ({_BY_MEASURE_FILLED}) GROUP BY 1, 2"
)
MEASURE_FLATLINE_ALERTS_SQL = q.flat_alerts(_BY_MEASURE_FILLED, key="measure_id")

READING_VERSIONS_SQL = f"""
WITH nights AS (SELECT * FROM ({_VALID}) WHERE measure_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY measure_id, date_time, ingest_date ORDER BY {q.LATEST_ORDER}) = 1),
changes AS (SELECT * FROM nights WINDOW w AS (PARTITION BY measure_id, date_time ORDER BY ingest_date) QUALIFY row_number() OVER w = 1
    OR lag(value) OVER w IS DISTINCT FROM value OR lag(quality) OVER w IS DISTINCT FROM quality)
SELECT measure_id, date_time, row_number() OVER w AS version, value, quality, ingest_date AS valid_from, lead(ingest_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY measure_id, date_time ORDER BY ingest_date)
"""


def _series(part: str, name: str) -> str:
    return (
        f"(SELECT station_id, date_time, value AS {name}, quality AS {name}_quality FROM ({_VALID}) WHERE contains(measure_id, '{part}') "
        f"QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY {q.LATEST_ORDER}) = 1)"
    )


LEVEL_FLOW_HISTORY_SQL = (
    f"SELECT station_id, date_time, level, level_quality, flow, flow_quality FROM {_series('-level-i-', 'level')} "
    f"FULL JOIN {_series('-flow-i-', 'flow')} USING (station_id, date_time)"
)
ANNUAL_MAXIMA_SQL = (
    "SELECT measure_id, year(date_time) AS year, max(value) AS peak_value, arg_min(date_time, (-value, date_time)) AS peak_time, "
    "count(*) AS good_readings, count(*) / (96.0 * (make_date(year(date_time) + 1, 1, 1) - make_date(year(date_time), 1, 1))) AS completeness "
    f"FROM ({_BY_MEASURE_LATEST}) WHERE quality = 'Good' AND value IS NOT NULL GROUP BY measure_id, year(date_time)"
)
