"""Jobs that build, check and load the reporting star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugekit.operators import incremental
from gaugekit.operators import star as ops
from gaugekit.plans import sql_parts as q
from gaugekit.sources.tables import read_table
from gaugekit.sources.versions import StoredTables
from gaugekit.sources.workspace import new_run_folder

log = logging.getLogger(__name__)

STAR_TABLES = ("dim_stations", "dim_measures", "fact_readings")


@dataclass
class Star:
    stations: DataFrame
    measures: DataFrame
    rows: DataFrame

    @property
    def fact(self) -> DataFrame:
        return ops.fact_of(self.rows)


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_catalogue")


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measure_fetches")


def _usable(spark: SparkSession, tables_dir: str, targets: str = ops.DEFAULT_TARGETS) -> DataFrame:
    measures = ops.flatten_measures(_catalogue(spark, tables_dir))
    return ops.usable_measures(ops.filter_parameters(measures, targets))


def _enriched(spark: SparkSession, tables_dir: str, targets: str = ops.DEFAULT_TARGETS) -> DataFrame:
    readings = ops.project_readings(_fetches(spark, tables_dir))
    return ops.enrich_readings(_usable(spark, tables_dir, targets), readings, keep_lineage=True)


def build_star(spark: SparkSession, tables_dir: str, targets: str = ops.DEFAULT_TARGETS) -> Star:
    """Catalogue and latest fetches into dimensions and keyed facts.

    The enriched readings, both dimensions and the keyed rows are each
    written once to the run's folder, so the checks and the load read
    stored rows instead of repeating the key assignment.
    """
    root = new_run_folder(spark, "star-build")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    enriched = staged(_enriched(spark, tables_dir, targets), "enriched")
    stations = staged(ops.dim_stations(enriched), "dim_stations")
    measures = staged(ops.dim_measures(enriched), "dim_measures")
    return Star(stations, measures, staged(ops.star_rows(enriched, stations, measures), "star_rows"))


def load_star(spark: SparkSession, star: Star, root: str) -> dict[str, int]:
    """Gated full refresh: replace the three tables together, and only if every rule holds.

    Constraints are checked before any write, and all three tables become
    visible at once, so readers never see new dimensions beside old facts.
    When blocked, or when the load stops midway, the stored star stays as it
    was. Returns the rows stored per table (empty when blocked).
    """
    checks = ops.check_constraints(star.stations, star.measures, star.fact).collect()
    failed = {r["rule"]: r["violations"] for r in checks if r["violations"]}
    if failed:
        log.warning("star load blocked by constraint violations: %s", failed)
        return {}
    tables = StoredTables(spark, root)
    contents = dict(zip(STAR_TABLES, (star.stations, star.measures, star.fact), strict=True))
    stored = tables.publish(*(tables.write(name, df) for name, df in contents.items()))
    for name, df in contents.items():
        tables.read(name, df.schema, version=stored).createOrReplaceTempView(name)
    return {name: stored.rows(name) for name in STAR_TABLES}


def flatten_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalogue measure with its station's attributes."""
    return ops.flatten_measures(_catalogue(spark, tables_dir)).select(*ops.MEASURE_COLUMNS)


def filter_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue measures whose parameter is exactly a configured target."""
    measures = ops.flatten_measures(_catalogue(spark, tables_dir))
    return ops.filter_parameters(measures).select(*ops.MEASURE_COLUMNS)


def usable_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targeted measures with a URL; the job fails if none matched."""
    return _usable(spark, tables_dir).select(*ops.MEASURE_COLUMNS)


def measure_request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next night's requests for every usable measure, each from its own mark."""
    return incremental.request_plan(_usable(spark, tables_dir), read_table(spark, tables_dir, "silver_readings"))


def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of each measure's latest successful fetch."""
    return ops.project_readings(_fetches(spark, tables_dir))


def latest_n_per_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest readings of each measure."""
    return ops.latest_n_per_measure(ops.project_readings(_fetches(spark, tables_dir)))


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched readings of usable measures with cleaned attributes."""
    readings = ops.project_readings(_fetches(spark, tables_dir))
    return ops.enrich_readings(_usable(spark, tables_dir), readings).select(*ops.ENRICHED_COLUMNS)


def dim_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension with dense ids."""
    return ops.dim_stations(_enriched(spark, tables_dir))


def dim_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure dimension with dense ids."""
    return ops.dim_measures(_enriched(spark, tables_dir))


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading facts keyed to both dimensions, quality as an integer."""
    return build_star(spark, tables_dir).fact


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id ranges of the three star tables, to show they are dense."""
    star = build_star(spark, tables_dir)
    return ops.surrogate_key_report(
        {
            "dim_stations": (star.stations, "station_id"),
            "dim_measures": (star.measures, "parameter_id"),
            "fact_readings": (star.fact, "fact_id"),
        }
    )


def star_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its station name, parameter and unit."""
    star = build_star(spark, tables_dir)
    return ops.star_query(star.fact, star.stations, star.measures)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every star rule, before anything is loaded."""
    star = build_star(spark, tables_dir)
    return ops.check_constraints(star.stations, star.measures, star.fact)


def star_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings, mean, min and max per station name and parameter."""
    star = build_star(spark, tables_dir)
    return ops.star_daily_report(ops.star_query(star.fact, star.stations, star.measures))


def star_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star, load it when every rule holds, return its rows."""
    star = build_star(spark, tables_dir)
    load_star(spark, star, new_run_folder(spark, "star") + "/star")
    return star.rows


def star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated refresh of the three star tables and what it wrote."""
    star = build_star(spark, tables_dir)
    written = load_star(spark, star, new_run_folder(spark, "star") + "/star")
    rows = [(name, bool(written), int(written.get(name, 0))) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, written boolean, rows_written bigint")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue text stripped of surrounding white space, nulls defaulted."""
    return ops.catalogue_text(_catalogue(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening dates parsed as strict ISO 8601."""
    return ops.opening_dates(_catalogue(spark, tables_dir))


def encode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer code of every published quality label."""
    return ops.quality_codes(_fetches(spark, tables_dir))


def failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures whose latest fetch failed, for retry or alerting."""
    return ops.failed_fetches(_fetches(spark, tables_dir))


def star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated full refresh, then the fact table as stored.

    When a rule fails nothing is written and the result is empty.
    """
    star = build_star(spark, tables_dir)
    root = new_run_folder(spark, "star") + "/star"
    if load_star(spark, star, root):
        return StoredTables(spark, root).read("fact_readings", star.fact.schema)
    return spark.createDataFrame([], star.fact.schema)


# -- expected results in SQL (DuckDB) -----------------------------------------
# Plain SQL over the input tables stating what each job returns; the tests
# compare the jobs with it. Surrogate ids are open by design, so only
# results that do not depend on them are stated.

_MEASURES = (
    "SELECT station_url, label, river_name, date_opened AS date_open, status[1].label AS status, "
    "coalesce(m.parameter, '') AS parameter, coalesce(m.notation, '') AS measure_notation, "
    "coalesce(m.unit_name, 'unknown') AS unit, coalesce(m.period, 'unknown') AS period, "
    "coalesce(m.measure_url, '') AS measure_url FROM (SELECT *, unnest(measures) AS m FROM station_catalogue)"
)
_TARGETED = f"SELECT * FROM ({_MEASURES}) WHERE parameter IN ('level', 'flow')"
_USABLE = f"SELECT * FROM ({_TARGETED}) WHERE measure_url <> ''"
_READINGS = (
    "SELECT measure_url, CAST(pos AS INT) AS item_pos, it.dateTime AS timestamp, it.value AS value, "
    "coalesce(it.quality, 'Unknown') AS quality FROM ("
    "SELECT measure_url, unnest(items) AS it, unnest(range(len(items))) AS pos FROM ("
    "SELECT * FROM measure_fetches WHERE http_status = 200 QUALIFY row_number() OVER "
    "(PARTITION BY measure_url ORDER BY requested_at DESC, fetch_id DESC) = 1))"
)
_ENRICHED = (
    f"SELECT {q.clean('m.label')} AS station_name, {q.clean('m.river_name')} AS river_name, "
    f"{q.instant('m.date_open')} AS date_opened, lower({q.clean('m.status')}) AS status, "
    f"{q.clean('m.station_url')} AS station_url, {q.clean('m.parameter')} AS parameter, "
    f"{q.clean('m.unit')} AS unit, m.measure_notation, {q.clean('m.measure_url')} AS measure_url, "
    f"{q.instant('r.timestamp')} AS measured_timestamp, r.value AS measured_value, "
    f"lower({q.clean('r.quality')}) AS measured_quality "
    f"FROM ({_USABLE}) m JOIN ({_READINGS}) r ON r.measure_url = m.measure_url"
)
_DIM_S = f"SELECT DISTINCT station_name, river_name, date_opened, status, station_url FROM ({_ENRICHED})"
_DIM_M = f"SELECT DISTINCT parameter, unit, measure_notation, measure_url FROM ({_ENRICHED})"
_STAR_ROWS = (
    "SELECT station_name, parameter, measured_timestamp, measured_value, unit "
    f"FROM ({_ENRICHED})"
)
_RULES = (
    "SELECT 'pk_dim_stations' AS rule, 0::BIGINT AS violations UNION ALL "
    "SELECT 'pk_dim_measures', 0 UNION ALL SELECT 'pk_fact_readings', 0 UNION ALL "
    "SELECT 'unique_measure_notation', coalesce(sum(n - 1), 0) FROM ("
    f"SELECT count(*) AS n FROM ({_DIM_M}) WHERE measure_notation IS NOT NULL GROUP BY measure_notation) UNION ALL "
    f"SELECT 'not_null_station_name', count_if(station_name IS NULL) FROM ({_DIM_S}) UNION ALL "
    f"SELECT 'not_null_date_opened', count_if(date_opened IS NULL) FROM ({_DIM_S}) UNION ALL "
    f"SELECT 'not_null_status', count_if(status IS NULL) FROM ({_DIM_S}) UNION ALL "
    f"SELECT 'not_null_parameter', count_if(parameter IS NULL) FROM ({_DIM_M}) UNION ALL "
    "SELECT 'not_null_fact_station_id', 0 UNION ALL SELECT 'not_null_fact_parameter_id', 0 UNION ALL "
    f"SELECT 'not_null_measured_timestamp', count_if(measured_timestamp IS NULL) FROM ({_ENRICHED}) UNION ALL "
    "SELECT 'fk_fact_station', 0 UNION ALL SELECT 'fk_fact_parameter', 0"
)

FLATTEN_MEASURES_SQL = _MEASURES
FILTER_PARAMETERS_SQL = _TARGETED
USABLE_MEASURES_SQL = _USABLE
MEASURE_REQUEST_PLAN_SQL = f"""
WITH silver AS ({q.SILVER}), span AS (SELECT min(date_time)::DATE AS oldest, max(date_time)::DATE AS newest FROM silver),
marks AS (SELECT measure_id AS measure_url, max(date_time) AS mark FROM silver GROUP BY 1),
firsts AS (SELECT measure_url, mark, newest, coalesce(mark::DATE - 35, oldest) AS first
    FROM (SELECT DISTINCT measure_url FROM ({_USABLE})) LEFT JOIN marks USING (measure_url), span),
requests AS (SELECT *, unnest(range((newest - first) // 52 + 1)) AS n FROM firsts)
SELECT measure_url, n + 1 AS request_no, {q.mark('mark')} AS last_loaded, first + (n * 52)::INT AS since_date,
    measure_url || '/readings.json?mineq-date=' || strftime(first + (n * 52)::INT, '%Y-%m-%d') || '&_limit=5000' AS request_url FROM requests
"""
PROJECT_READINGS_SQL = _READINGS
LATEST_N_PER_MEASURE_SQL = (
    "SELECT measure_url, CAST(rank AS INT) AS rank, measured_timestamp, value, quality FROM ("
    "SELECT *, row_number() OVER (PARTITION BY measure_url ORDER BY measured_timestamp DESC, item_pos) AS rank "
    f"FROM (SELECT *, {q.instant('timestamp')} AS measured_timestamp FROM ({_READINGS})) "
    "WHERE measured_timestamp IS NOT NULL) WHERE rank <= 10"
)
ENRICH_READINGS_SQL = _ENRICHED
STAR_QUERY_SQL = _STAR_ROWS
STAR_DAILY_REPORT_SQL = (
    "SELECT station_name, parameter, CAST(measured_timestamp AS DATE) AS date, count(*) AS readings, "
    "count(measured_value) AS values, avg(measured_value) AS mean_value, min(measured_value) AS min_value, "
    f"max(measured_value) AS max_value FROM ({_STAR_ROWS}) WHERE measured_timestamp IS NOT NULL GROUP BY 1, 2, 3"
)
CHECK_CONSTRAINTS_SQL = _RULES
SURROGATE_KEYS_SQL = (
    "SELECT 'dim_stations' AS table_name, count(*) AS rows, CASE WHEN count(*) > 0 THEN 1 END::BIGINT AS min_id, "
    f"CASE WHEN count(*) > 0 THEN count(*) END AS max_id, count(*) AS distinct_ids FROM ({_DIM_S}) UNION ALL "
    "SELECT 'dim_measures', count(*), CASE WHEN count(*) > 0 THEN 1 END, CASE WHEN count(*) > 0 THEN count(*) END, "
    f"count(*) FROM ({_DIM_M}) UNION ALL "
    "SELECT 'fact_readings', count(*), CASE WHEN count(*) > 0 THEN 1 END, CASE WHEN count(*) > 0 THEN count(*) END, "
    f"count(*) FROM ({_ENRICHED})"
)
STAR_REFRESH_SQL = (
    f"WITH ok AS (SELECT sum(violations) = 0 AS clean FROM ({_RULES})) "
    f"SELECT 'dim_stations' AS table_name, clean AS written, CASE WHEN clean THEN (SELECT count(*) FROM ({_DIM_S})) ELSE 0 END AS rows_written FROM ok UNION ALL "
    f"SELECT 'dim_measures', clean, CASE WHEN clean THEN (SELECT count(*) FROM ({_DIM_M})) ELSE 0 END FROM ok UNION ALL "
    f"SELECT 'fact_readings', clean, CASE WHEN clean THEN (SELECT count(*) FROM ({_ENRICHED})) ELSE 0 END FROM ok"
)
CLEAN_TEXT_SQL = (
    f"SELECT station_url, {q.clean('label')} AS label_clean, {q.clean('river_name')} AS river_clean, "
    f"lower({q.clean('status[1].label')}) AS status_clean FROM station_catalogue"
)
PARSE_TIMESTAMPS_SQL = (
    f"SELECT station_url, date_opened AS date_opened_raw, {q.instant('date_opened')} AS date_opened "
    "FROM station_catalogue"
)
ENCODE_QUALITY_SQL = (
    "SELECT quality, CAST(CASE lower(" + q.clean("quality", "unknown") + ") WHEN 'unchecked' THEN 0 "
    "WHEN 'checked' THEN 1 ELSE -1 END AS INT) AS code FROM ("
    "SELECT DISTINCT it.quality AS quality FROM (SELECT unnest(items) AS it FROM measure_fetches))"
)
FAILED_FETCHES_SQL = (
    "SELECT measure_url, attempts, failures, last.s AS last_status, last.t AS last_requested_at, ever_succeeded FROM ("
    "SELECT measure_url, count(*) AS attempts, count_if(coalesce(http_status <> 200, true)) AS failures, "
    "arg_max({'s': http_status, 't': timezone('UTC', requested_at)}, (requested_at, fetch_id)) AS last, "
    "count_if(http_status = 200) > 0 AS ever_succeeded FROM measure_fetches GROUP BY 1) "
    "WHERE coalesce(last.s <> 200, true)"
)
