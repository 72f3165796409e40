"""Named input tables in a directory, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "raw_readings",
    "gauge_payloads",
    "silver_readings",
    "station_catalogue",
    "measure_fetches",
    "load_runs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one named Parquet table; filters and projections push down."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def use_utc(spark: SparkSession) -> None:
    """Days and marks are defined in UTC; run the session in UTC as well."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def spread(df: DataFrame) -> DataFrame:
    """Give an input read as few partitions one partition per core.

    A small table stored as a single file is scanned by a single task, so
    row-wise parsing after the scan would run on one core. Large inputs are
    already split into many scan partitions and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
