"""From scores to decisions: cut-offs, and whether one scorer beats another.

Both start from the counts of positives and negatives at or above every
distinct score. These are running sums over a range partitioning of the
scores, as for the exact AUC, so no task holds all scores of a label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize


def score_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per distinct ``score`` of the groups ``by``: ``pos`` and ``neg``, the rows
    with that score and ``truth`` 1 or 0, and ``hits`` and ``misses``, those at or
    above it. Rows without a score or truth don't count."""
    number = lambda truth: F.count(F.when(F.col("truth") == truth, 1))
    counts = df.filter("score is not null and truth is not null").groupBy(*by, "score").agg(number(1).alias("pos"), number(0).alias("neg"))
    counts = materialize(counts.repartitionByRange(*by, "score").withColumn("range", F.spark_partition_id()))
    higher = Window.partitionBy(*by).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*by, "range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    above = lambda c: F.coalesce(F.sum(c).over(higher), F.lit(0))
    ranges = ranges.select(*by, "range", above("p").alias("p"), above("n").alias("n"))
    within = Window.partitionBy(*by, "range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c, higher: F.sum(c).over(within) + F.col(higher)
    return counts.join(ranges, [*by, "range"]).select(*by, "score", "pos", "neg", running("pos", "p").alias("hits"), running("neg", "n").alias("misses"))


def best_cutoffs(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``cutoff`` and ``f1`` per group: flagging all rows that score at least
    ``cutoff`` gives the highest F1, and of equals the highest cut-off counts.
    Groups without positives have no row."""
    curve = score_curve(df, by)
    positives = curve.groupBy(*by).agg(F.sum("pos").alias("positives")).filter("positives > 0")
    f1 = 2 * F.col("hits") / (F.col("hits") + F.col("misses") + F.col("positives"))
    best = curve.join(positives, list(by)).groupBy(*by).agg(F.max(F.struct(f1.alias("f1"), F.col("score").alias("cutoff"))).alias("best"))
    return best.select(*by, "best.cutoff", "best.f1")


def compare_auc(scores: DataFrame, first: str, second: str) -> DataFrame:
    """Per ``label``: the AUC of two scorers, the ``difference`` (second less
    first), its ``std_error`` and the bounds ``low`` and ``high`` of its 95 %
    confidence interval.

    ``scores`` has ``scorer``, ``id``, ``label``, ``score`` and ``truth``; rows of
    equal ``id`` are copies, and count each. A row's place is the share of the other
    class that it ranks rightly against, ties half. The AUC is the mean place, and
    the error follows from how the places of the same row differ. Measures are NULL
    where a class or the scores are missing."""
    scores = materialize(scores.filter("truth is not null"))
    curve = score_curve(scores, ["scorer", "label"])
    totals = curve.groupBy("scorer", "label").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    share = F.when(F.col("truth") == 1, (F.col("N") - F.col("misses") + F.col("neg") / 2) / F.nullif("N", F.lit(0)))
    share = share.otherwise((F.col("hits") - F.col("pos") / 2) / F.nullif("P", F.lit(0)))
    placed = scores.join(curve, ["scorer", "label", "score"], "left").join(totals, ["scorer", "label"], "left").withColumn("place", share)

    of = lambda scorer: F.max(F.when(F.col("scorer") == scorer, F.col("place")))
    rows = placed.groupBy("label", "id", "truth").agg(F.count(F.when(F.col("scorer") == first, 1)).alias("n"), of(first).alias("a"), of(second).alias("b"))
    rows = rows.withColumn("d", F.col("b") - F.col("a"))
    n, total = F.col("n"), lambda truth, c: F.sum(F.when(F.col("truth") == truth, c))
    sums = rows.groupBy("label").agg(
        *(F.coalesce(total(t, n), F.lit(0)).alias(name) for t, name in ((1, "positives"), (0, "negatives"))),
        *(total(1, n * F.col(c)).alias(c) for c in "ab"),
        *(total(t, n * F.col("d")).alias(f"d{t}") for t in (0, 1)),
        *(total(t, n * F.col("d") ** 2).alias(f"dd{t}") for t in (0, 1)),
    )

    def variance_of_mean(truth: int, count: str):
        size = F.col(count)
        spread = F.greatest(F.col(f"dd{truth}") - F.col(f"d{truth}") ** 2 / F.nullif(size, F.lit(0)), F.lit(0.0))
        return F.when(size > 1, spread / F.nullif(size - 1, F.lit(0)) / F.nullif(size, F.lit(0)))

    P = F.nullif("positives", F.lit(0))
    measured = sums.select(
        "label", "positives", "negatives",
        (F.col("a") / P).alias("first_auc"), (F.col("b") / P).alias("second_auc"), (F.col("d1") / P).alias("difference"),
        F.sqrt(variance_of_mean(1, "positives") + variance_of_mean(0, "negatives")).alias("std_error"),
    )
    bound = lambda sign: F.col("difference") + sign * 1.96 * F.col("std_error")
    return measured.withColumn("low", bound(-1)).withColumn("high", bound(1))
