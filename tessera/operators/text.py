"""Text preparation and features for labelled comments.

Tokens: lower-case, then split at every single ASCII whitespace character
(space, tab, newline, vertical tab, form feed, carriage return); inner and
leading empty tokens stay, trailing ones go. That is MLlib's ``Tokenizer``,
which runs in the JVM.

Hashed term frequencies use MLlib's ``HashingTF`` (MurmurHash3 x86 32-bit,
seed 42, over the token's UTF-8 bytes, non-negative modulo the width). Spark
SQL's ``hash`` function is a different variant of the same hash and must not
be used instead.

Sparse vectors are turned into ``(bucket, value)`` rows without Python, from the
arrays that they consist of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IDF, HashingTF, IDFModel, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fill_missing_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL in the given string columns with ``""``; nothing else
    changes (labels keep their NULLs)."""
    return df.na.fill("", subset=list(cols))


def label_columns(df: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Every column but the id and the text, in schema order."""
    return [c for c in df.columns if c not in (id_col, text_col)]


def labels_long(df: DataFrame, id_col: str, text_col: str, label: str = "label", value: str = "value") -> DataFrame:
    """One row per input row and label column: id, label name, value (NULL kept)."""
    labels = label_columns(df, id_col, text_col)
    return df.unpivot([id_col], labels, label, value)


def hash_bucket(key: Column | str, buckets: int = 100) -> Column:
    """The first 8 hex digits of the MD5 of the key's UTF-8 bytes, as an
    unsigned integer, modulo ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets))


def hash_split(df: DataFrame, key: str, train_percent: int = 75, side: str = "side") -> DataFrame:
    """Add ``side`` = 'train' when the key's hash bucket (of 100) is below
    ``train_percent``, else 'test'. Equal keys always land on the same side,
    whatever the partitioning or row order."""
    return df.withColumn(side, F.when(hash_bucket(key) < train_percent, F.lit("train")).otherwise(F.lit("test")))


def tokenize(df: DataFrame, text_col: str, out: str = "tokens") -> DataFrame:
    """Add the token array of ``text_col`` (which must not be NULL)."""
    return Tokenizer(inputCol=text_col, outputCol=out).transform(df)


def token_profile(tokens: Column | str) -> tuple[Column, Column]:
    """(token count, empty-token count) of a token array."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.size(t).cast("int"), F.size(F.filter(t, lambda s: s == F.lit(""))).cast("int")


def hashing_tf(df: DataFrame, tokens: str, out: str, num_features: int) -> DataFrame:
    """Add raw term counts by hash bucket as a sparse vector."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def sparse_entries(vec: Column | str) -> Column:
    """A sparse or dense ML vector as an array of ``struct(bucket, value)`` of
    its stored entries."""
    v = F.col(vec) if isinstance(vec, str) else vec
    parts = F.unwrap_udt(v)
    buckets = F.coalesce(parts["indices"], F.transform(parts["values"], lambda _, i: i))
    return F.arrays_zip(buckets.alias("bucket"), parts["values"].alias("value"))


def explode_sparse(df: DataFrame, vec: str, keep: Sequence[str], bucket: str = "bucket", value: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector column: keep..., bucket, value."""
    e = df.select(*keep, F.explode(sparse_entries(vec)).alias("__e"))
    return e.select(*keep, F.col("__e.bucket").alias(bucket), F.col("__e.value").alias(value))


def fit_idf(train: DataFrame, tf_col: str, out: str) -> IDFModel:
    """Learn ``idf = ln((M + 1) / (df + 1))`` per bucket from training rows."""
    return IDF(inputCol=tf_col, outputCol=out).fit(train)


def idf_table(spark: SparkSession, model: IDFModel, num_features: int) -> DataFrame:
    """Every bucket of a fitted IDF model: num_features, bucket, df, idf.

    The model holds one value per bucket, a size set by the hashing width and
    not by the data.
    """
    dfs = [int(v) for v in model.docFreq]
    idfs = [float(v) for v in model.idf.toArray()]
    rows = [(num_features, i, dfs[i], idfs[i]) for i in range(num_features)]
    return spark.createDataFrame(rows, "num_features int, bucket int, df bigint, idf double")


def token_occurrences(df: DataFrame, tokens: str, min_count: int = 1) -> DataFrame:
    """token, occurrences over every token of every row (empty token
    included), keeping tokens seen at least ``min_count`` times. The grouped
    count combines per task before the shuffle, so a very frequent token costs
    one partial count per task."""
    occ = df.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return occ.filter(F.col("occurrences") >= min_count)
