"""Price moments over listing rows arriving as a stream.

Both jobs read new Parquet files from a folder with Structured Streaming,
parse the price like the batch jobs, and keep one moment state per group in
Spark's state store. The checkpoint folder holds the source offsets and the
states, so a restarted query resumes where it stopped and counts no file
twice. After every micro-batch the changed states are appended to a change
log under the batch id (``tessera.sources.changelog``); the current table is
the latest row per group.

``count``, ``avg`` and ``var_pop`` are merge-friendly aggregates, so the states
do not depend on how rows are split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.parsing import parse_number
from tessera.functions.times import utc_date, wall_clock_as_utc
from tessera.sources.changelog import ChangeLog


def listing_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Listing rows from Parquet files appearing in ``folder`` (matching ``glob``)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _sink(spark: SparkSession, table: str):
    log = ChangeLog(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    return write


def start_group_moments(
    stream: DataFrame, by: Sequence[str], checkpoint: str, table: str, available_now: bool = True
) -> StreamingQuery:
    """Running (n, mean, var_pop) of parsed prices per group of ``by``."""
    spark = stream.sparkSession
    parsed = stream.select(*by, parse_number("price").alias("price")).filter(F.col("price").isNotNull())
    states = parsed.groupBy(*by).agg(F.count("price").alias("n"), F.avg("price").alias("mean"), F.var_pop("price").alias("var_pop"))
    writer = (
        states.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_sink(spark, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_daily_moments(
    stream: DataFrame, checkpoint: str, table: str, lateness: str = "21 days", available_now: bool = True
) -> StreamingQuery:
    """Running (n, mean, var_pop) per calendar day of ``scraped_at``.

    A wall-clock ``scraped_at`` is read as UTC, so days are the stored
    calendar dates whatever the session time zone.

    Rows up to ``lateness`` behind the newest scrape time seen are added to
    their own day; the watermark lets Spark drop the state of days that can
    no longer change.
    """
    spark = stream.sparkSession
    ts = F.col("scraped_at")
    if isinstance(stream.schema["scraped_at"].dataType, T.TimestampNTZType):
        ts = wall_clock_as_utc(ts)
    parsed = stream.select(ts.alias("event_time"), parse_number("price").alias("price")).filter(F.col("price").isNotNull())
    daily = (
        parsed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count("price").alias("n"), F.avg("price").alias("mean"), F.var_pop("price").alias("var_pop"))
        .select(utc_date(F.col("window.start")).alias("day"), "n", "mean", "var_pop")
    )
    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_sink(spark, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_states(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The latest state per group from a change log table."""
    return ChangeLog(spark, table).latest(keys)
