"""The nightly run log: outcomes per run date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.functions import utc_date


def run_date_of(run_date: str = "run_date", triggered_at: str = "triggered_at"):
    """The scheduler's date when it is a real YYYY-MM-DD, else the trigger's UTC date."""
    given = F.when(F.col(run_date).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col(run_date).try_cast("date"))
    return F.coalesce(given, utc_date(F.col(triggered_at)))


def run_outcomes(runs: DataFrame) -> DataFrame:
    """Attempts, failures, final outcome and recovery per run date."""
    per = runs.groupBy(run_date_of().alias("run_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "failed").alias("failures"),
        F.max_by("outcome", F.struct("triggered_at", "run_id")).alias("final_outcome"),
    )
    return per.withColumn(
        "recovered", (F.col("failures") > 0) & (F.col("final_outcome") == "succeeded")
    )
