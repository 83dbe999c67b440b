"""Positions of rows in the order of a key, without a single-task window.

``row_positions`` range-partitions by the key, numbers rows inside each
partition, and shifts each partition by the row count of the partitions before
it. The numbered rows are stored once: counts and shifted rows must come from the
same partitions, and Spark may cut ranges anew whenever it computes them. The key
must be unique for the positions to be well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize


def row_positions(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Add ``name`` = 0-based rank of each row by ``order_col`` ascending."""
    local = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = local.withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    local = materialize(local.drop("__mid"))
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__pid",
        (F.sum("__rows").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    joined = local.join(offsets, "__pid")
    return joined.withColumn(name, (F.col("__off") + F.col("__local")).cast("long")).drop(
        "__pid", "__local", "__off"
    )


def first_rows(df: DataFrame, order_col: str, limit: int, total: int | None = None, name: str = "position") -> DataFrame:
    """The first ``limit`` rows by a unique numeric ``order_col``, with positions.

    Instead of numbering the whole table, an approximate quantile of the key
    gives a cut-off that keeps a little more than ``limit`` rows; the cut-off is
    widened until it provably keeps enough, and only the kept rows are numbered.
    The answer is exact; the approximation only decides how much is shuffled.
    """
    n = df.count() if total is None else total
    if n <= limit:
        return row_positions(df, order_col, name)
    frac = min(1.0, limit / n * 1.02 + 16.0 / n)
    while True:
        cut = df.agg(F.percentile_approx(order_col, frac, 10000).alias("c")).first()["c"]
        kept = df.filter(F.col(order_col) <= F.lit(cut))
        if frac >= 1.0 or kept.count() >= limit:
            break
        frac = min(1.0, frac * 2)
    return row_positions(kept, order_col, name).filter(F.col(name) < limit)
