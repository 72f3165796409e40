"""Jobs on the nightly run log (``load_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugekit.operators import incremental
from gaugekit.operators import runs as ops
from gaugekit.plans import sql_parts as q
from gaugekit.sources.tables import read_table


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: attempts, failures and whether a rerun recovered."""
    return ops.run_outcomes(read_table(spark, tables_dir, "load_runs"))


def lookback_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the first date its 35-day re-fetch asks for."""
    return incremental.lookback_window(read_table(spark, tables_dir, "load_runs"))


# -- expected results in SQL (DuckDB) -----------------------------------------
# Plain SQL over the input tables stating what each job returns; the tests
# compare the jobs with it.

RUN_OUTCOMES_SQL = (
    "SELECT day AS run_date, count(*) AS attempts, count_if(outcome = 'failed') AS failures, "
    "arg_max(outcome, (triggered_at, run_id)) AS final_outcome, "
    "count_if(outcome = 'failed') > 0 AND arg_max(outcome, (triggered_at, run_id)) = 'succeeded' AS recovered "
    "FROM (SELECT *, coalesce(CASE WHEN regexp_matches(run_date, '^\\d{4}-\\d{2}-\\d{2}$') "
    "THEN try_cast(run_date AS DATE) END, CAST(timezone('UTC', triggered_at) AS DATE)) AS day "
    "FROM load_runs) GROUP BY day"
)
LOOKBACK_WINDOW_SQL = (
    f"SELECT run_id, mark_read, CAST({q.instant('mark_read')} AS DATE) - 35 AS since_date FROM load_runs"
)
