"""Named Parquet tables in a folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reading through Spark keeps column pruning and filter
push-down: callers select the columns they need and Catalyst narrows the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.storage import is_folder


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream: all files of its folder as they arrive, or
    the table's single file."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # Spark streams from folders only
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


#: Rows that one task works on where the work per row is heavy.
ROWS_PER_TASK = 100_000


def spread(df: DataFrame, min_partitions: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal the rows of ``df`` evenly to partitions of at most about
    ``rows_per_task`` rows, and to at least as many as the cluster has task slots,
    so that heavy per-row work runs in parallel and larger tables mean more tasks.

    The partitions of a scan can't be relied on: a file is split by bytes, but each
    row group is read as a whole by one task, and the others get nothing."""
    slots = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, -(-df.count() // rows_per_task)))


def fit_partitions(df: DataFrame, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Coalesce ``df`` (of ``rows`` rows) to about ``rows_per_task`` rows per
    partition when it has more partitions than that. Iterative learners run
    one or two stages per step, and on small inputs the per-task cost of many
    tiny partitions dominates; large inputs keep their partitions."""
    want = max(1, -(-rows // rows_per_task))
    if df.rdd.getNumPartitions() > want:
        return df.coalesce(want)
    return df
