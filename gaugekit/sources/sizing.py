"""How many files and tasks a table with date partitions is written by."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target rows per written file; a day with more rows is split into several
# files written by separate tasks.
ROWS_PER_FILE = 2_000_000


def partition_sizes(df: DataFrame, part_col: str) -> dict:
    """Rows of each partition value (a day); one row per value reaches the driver."""
    return {r[0]: r[1] for r in df.groupBy(part_col).count().collect()}


def spread_by_partition(df: DataFrame, part_col: str, sizes: dict,
                        salt_cols: tuple[str, ...] = ("station_id", "date_time")) -> DataFrame:
    """Arrange rows so each partition value is written by its own task(s).

    ``sizes`` holds the rows of each partition value. A value with more than
    ROWS_PER_FILE rows is salted by a hash of the series key into as many
    files as its own size needs, however small the others are. Small values
    share tasks, two per core; beyond that the task count follows the rows,
    without an upper limit, so the size of a task does not grow with the data.
    """
    files = {value: math.ceil(n / ROWS_PER_FILE) for value, n in sizes.items()}
    slots = 2 * df.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(sum(files.values()), max(slots, 2 * math.ceil(sum(sizes.values()) / ROWS_PER_FILE))))
    large = [F.lit(x) for value, n in files.items() if n > 1 and value is not None for x in (value, n)]
    salt = F.lit(0)
    if large:
        salt = F.pmod(F.xxhash64(*salt_cols), F.coalesce(F.create_map(*large)[F.col(part_col)], F.lit(1)))
    return df.withColumn("_file", salt).repartition(tasks, part_col, "_file").drop("_file")
