"""Scoring a stream of comments with saved per-label classifiers.

The scoring pipeline (``tessera.plans.comments.scoring_pipeline``) is loaded
once when the query starts. Each micro-batch is scored row by row in the JVM
and appended to a Parquet table through Spark's file sink, whose commit log
makes every batch land exactly once, also across a stop and restart from the
same checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.classification import positive_scores


def comment_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Comment rows from Parquet files appearing in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_scoring(
    stream: DataFrame, model_path: str, labels: Sequence[str], id_col: str, checkpoint: str, table: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``id_col, label, score`` for every arriving row and label."""
    model = PipelineModel.load(model_path)
    scores = positive_scores(model.transform(stream), [id_col], labels)
    writer = (
        scores.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
