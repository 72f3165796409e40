"""Dense surrogate keys and size-checked dimension joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every executor; larger
# ones are joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def dense_ids(df: DataFrame, id_col: str, order_cols: list[str], buckets: int | None = None) -> DataFrame:
    """Number rows 1..n without a global sort or a single-task window.

    Rows are hashed into a fixed number of buckets, numbered within each
    bucket, and shifted by the running count of the buckets before it.
    The bucket table has ``buckets`` rows at most, so broadcasting it is
    always safe. The numbering is deterministic for a given input, which
    keeps it stable when a lost task is recomputed.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    hashed = df.withColumn("_bk", F.pmod(F.xxhash64(*order_cols), F.lit(n)))
    w = Window.partitionBy("_bk").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = hashed.withColumn("_li", F.row_number().over(w))
    counts = local.groupBy("_bk").agg(F.max("_li").alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        local.join(F.broadcast(offsets.select("_bk", "_off")), on="_bk", how="inner")
        .withColumn(id_col, (F.col("_off") + F.col("_li")).cast("bigint"))
        .drop("_bk", "_li", "_off")
    )


def null_safe_lookup(rows: DataFrame, dim: DataFrame, attrs: list[str], id_col: str,
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join ``dim``'s id onto ``rows`` matching all ``attrs``, NULL equal to NULL.

    The dimension is broadcast only after counting it; beyond the limit the
    join shuffles both sides on the attributes.
    """
    renamed = dim.select(F.col(id_col), *[F.col(a).alias(f"_d_{a}") for a in attrs])
    small = renamed.count() <= max_broadcast_rows
    side = F.broadcast(renamed) if small else renamed
    cond: Column | None = None
    for a in attrs:
        c = rows[a].eqNullSafe(side[f"_d_{a}"])
        cond = c if cond is None else cond & c
    return rows.join(side, cond, "left").drop(*[f"_d_{a}" for a in attrs])
