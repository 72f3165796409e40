"""Intermediate tables in the shared folder that all executors see."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugekit.sources.workspace import new_run_folder, remove_own_folder


def materialize(df: DataFrame, purpose: str = "corpus") -> DataFrame:
    """Write a table once and read it back.

    What follows starts from the files, so neither a second use nor a lost executor repeats the
    work before. The folder is new for each call and lies under spark.checkpoint.dir.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored._own_folder = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the files of a table that materialize() wrote and nothing reads any more."""
    remove_own_folder(stored.sparkSession, stored._own_folder)
