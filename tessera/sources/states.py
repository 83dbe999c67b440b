"""Stored moment states, and a store that counts each batch exactly once.

A state folder is a Parquet table with the state columns ``n`` (64-bit),
``mean`` and ``var_pop`` (doubles) plus any key columns. Parquet keeps doubles
bit for bit, NaN included.

``BatchStateStore`` keeps one state per named batch so that a job folding new
data into running totals can be rerun after a stop without counting a batch
twice. Every write goes to a new attempt folder and a batch counts only once
some attempt of it has committed (Spark writes ``_SUCCESS`` last); nothing is
ever deleted or overwritten, so a crash mid-write cannot corrupt the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.storage import child_folders, is_committed

STATE_COLUMNS = ("n", "mean", "var_pop")


def _typed(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    return states.select(
        *keys,
        F.col("n").cast(T.LongType()).alias("n"),
        F.col("mean").cast(T.DoubleType()).alias("mean"),
        F.col("var_pop").cast(T.DoubleType()).alias("var_pop"),
    )


def write_moment_states(states: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write states (key columns plus n, mean, var_pop) as a table at ``path``.

    The default mode refuses to touch an existing folder; pass
    ``mode="overwrite"`` to replace a folder deliberately. ``fmt`` may be
    ``"parquet"`` or ``"csv"`` (tab-separated, no header, for line-based tools).
    """
    keys = [c for c in states.columns if c not in STATE_COLUMNS]
    typed = states.select(*keys, *STATE_COLUMNS)
    if fmt == "parquet":
        typed.write.mode(mode).parquet(path)
    elif fmt == "csv":
        typed.write.mode(mode).option("sep", "\t").option("header", False).csv(path)
    else:
        raise ValueError(f"unknown state format {fmt!r}")


def read_moment_states(
    spark: SparkSession, path: str, keys: Sequence[str] = (), fmt: str = "parquet", key_schema: str | None = None
) -> DataFrame:
    """Read states written by ``write_moment_states``; n comes back as bigint."""
    keys = list(keys)
    if fmt == "parquet":
        return _typed(spark.read.parquet(path), keys)
    if fmt == "csv":
        key_part = (key_schema + ", ") if key_schema else ""
        schema = key_part + "n bigint, mean double, var_pop double"
        df = spark.read.schema(schema).option("sep", "\t").option("header", False).csv(path)
        return _typed(df, keys)
    raise ValueError(f"unknown state format {fmt!r}")


class BatchStateStore:
    """Append-only store of one moment state per batch identity.

    Layout: ``<root>/batch=<id>/attempt=<uuid>/`` Parquet folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batch_dir(self, batch_id: str) -> str:
        return f"{self.root}/batch={batch_id}"

    def committed_attempt(self, batch_id: str) -> str | None:
        """The first committed attempt folder of a batch, if any."""
        base = self._batch_dir(batch_id)
        for name in child_folders(self.spark, base):
            if is_committed(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def has_batch(self, batch_id: str) -> bool:
        return self.committed_attempt(batch_id) is not None

    def add(self, batch_id: str, state: DataFrame) -> bool:
        """Store ``state`` for ``batch_id`` unless that batch is already stored.

        Returns whether a new attempt was written.
        """
        if self.has_batch(batch_id):
            return False
        path = f"{self._batch_dir(batch_id)}/attempt={uuid.uuid4().hex}"
        write_moment_states(state.select(*STATE_COLUMNS), path)
        return True

    def batches(self) -> list[str]:
        """Identities of the batches with a committed attempt."""
        ids = [n.split("=", 1)[1] for n in child_folders(self.spark, self.root) if n.startswith("batch=")]
        return [b for b in ids if self.has_batch(b)]

    def states(self) -> DataFrame:
        """One state row per committed batch, with its ``batch`` identity."""
        paths = [self.committed_attempt(b) for b in self.batches()]
        if not paths:
            schema = "n bigint, mean double, var_pop double, batch string"
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", self.root).parquet(*paths)
        return _typed(df.withColumn("batch", F.col("batch").cast("string")), ["batch"]).select("n", "mean", "var_pop", "batch")
