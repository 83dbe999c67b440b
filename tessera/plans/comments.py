"""Text jobs over labelled user comments.

Every job starts from the same preparation: missing comment text becomes
``""`` (labels are left alone), rows are split into 'train' and 'test' by a
hash of ``comment_id``, and text is tokenized. Labels are every column but
``comment_id`` and ``comment_text``; no label is named in the code.

The classification jobs fit one logistic model per label on TF-IDF features
(hash widths 500, 1000, 2000, IDF learned on training rows only) or on averaged
word vectors, and score test rows. Tokens are computed once and each
feature setting once; both are cached while the per-label models are fitted.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import classification as C
from tessera.operators import text as X
from tessera.operators.decisions import best_cutoffs, compare_auc
from tessera.operators.word_vectors import average_word_vectors, fit_word_vectors
from tessera.sources.storage import fresh_folder, materialize
from tessera.sources.tables import fit_partitions, read_table, spread

ID = "comment_id"
TEXT = "comment_text"
WIDTHS = (500, 1000, 2000)
#: L2 penalties tried when a model is selected.
STRENGTHS = (0.0, 0.01, 0.1)
SCORING_WIDTH = 2000
MAX_ITER = 50
W2V_SIZE = 100


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comments")


def labels_of(df: DataFrame) -> list[str]:
    """The label columns of a comments frame."""
    return X.label_columns(df, ID, TEXT)


def prepare(comments: DataFrame) -> DataFrame:
    """Filled text, ``side`` and ``tokens`` for every comment row."""
    filled = X.fill_missing_text(spread(comments), [TEXT])
    return X.tokenize(X.hash_split(filled, ID), TEXT, "tokens")


# ------------------------------------------------------------ preparation


def comments_fill_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment with NULL text replaced by ``""``."""
    return X.fill_missing_text(_comments(spark, folder), [TEXT])


FILL_TEXT_SQL = """
SELECT * REPLACE (coalesce(comment_text, '') AS comment_text) FROM comments
"""


def comments_label_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment and label column: comment_id, label, value."""
    return X.labels_long(_comments(spark, folder), ID, TEXT)


LABEL_LONG_SQL = """
SELECT comment_id, label, CAST(value AS INTEGER) AS value
FROM (SELECT * EXCLUDE (comment_text) FROM comments)
UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(* EXCLUDE (comment_id))))
"""


def comments_split(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, side ('train' or 'test') by the hash of comment_id."""
    return X.hash_split(_comments(spark, folder).select(ID), ID)


_SIDE_SQL = "CASE WHEN ('0x' || substr(md5(comment_id), 1, 8))::UBIGINT % 100 < 75 THEN 'train' ELSE 'test' END"

SPLIT_SQL = f"SELECT comment_id, {_SIDE_SQL} AS side FROM comments"


def comments_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, tokens (lower-cased, split at single whitespace)."""
    filled = X.fill_missing_text(_comments(spark, folder), [TEXT])
    return X.tokenize(filled, TEXT, "tokens").select(ID, "tokens")


_TOKENS_EXPR = """
CASE WHEN t = '' THEN ['']
     WHEN regexp_replace(t, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(t, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END
"""

TOKENS_SQL = f"""
WITH c AS (SELECT comment_id, lower(coalesce(comment_text, '')) AS t FROM comments)
SELECT comment_id, {_TOKENS_EXPR} AS tokens FROM c
"""


def comments_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, chars (code points), tokens, empty_tokens."""
    prepared = X.tokenize(X.fill_missing_text(_comments(spark, folder), [TEXT]), TEXT, "tokens")
    n_tokens, n_empty = X.token_profile("tokens")
    return prepared.select(ID, F.length(TEXT).cast("int").alias("chars"), n_tokens.alias("tokens"), n_empty.alias("empty_tokens"))


TOKEN_COUNTS_SQL = f"""
WITH c AS (SELECT comment_id, coalesce(comment_text, '') AS raw, lower(coalesce(comment_text, '')) AS t FROM comments),
k AS (SELECT comment_id, raw, {_TOKENS_EXPR} AS tokens FROM c)
SELECT comment_id, CAST(length(raw) AS INTEGER) AS chars, CAST(len(tokens) AS INTEGER) AS tokens,
       CAST(len(list_filter(tokens, lambda s: s = '')) AS INTEGER) AS empty_tokens
FROM k
"""


def comments_label_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Per side and label: positives, negatives, missing."""
    comments = _comments(spark, folder)
    split = X.hash_split(comments, ID)
    labels = labels_of(comments)
    long = split.unpivot([ID, "side"], labels, "label", "value")
    v = F.col("value")
    return long.groupBy("side", "label").agg(
        F.sum(F.when(v == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(v == 0, 1).otherwise(0)).cast("long").alias("negatives"),
        F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("long").alias("missing"),
    )


LABEL_PREVALENCE_SQL = f"""
WITH l AS (
  SELECT side, label, value
  FROM (SELECT * EXCLUDE (comment_text), {_SIDE_SQL} AS side FROM comments)
  UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(* EXCLUDE (comment_id, side))))
)
SELECT side, label, CAST(count(*) FILTER (WHERE value = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS missing
FROM l GROUP BY side, label
"""


# --------------------------------------------------------------- features


def comments_hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """num_features, comment_id, bucket, tf for each width and non-empty bucket."""
    prepared = X.tokenize(X.fill_missing_text(_comments(spark, folder), [TEXT]), TEXT, "tokens")
    for m in WIDTHS:
        prepared = X.hashing_tf(prepared, "tokens", f"tf_{m}", m)
    def tagged(m: int):
        return lambda e: F.struct(F.lit(m).alias("num_features"), e["bucket"].alias("bucket"), e["value"].alias("tf"))

    entries = [F.transform(X.sparse_entries(f"tf_{m}"), tagged(m)) for m in WIDTHS]
    out = prepared.select(ID, F.explode(F.concat(*entries)).alias("__e"))
    return out.select(F.col("__e.num_features").alias("num_features"), ID, F.col("__e.bucket").alias("bucket"), F.col("__e.tf").alias("tf"))


def comments_idf(spark: SparkSession, folder: str) -> DataFrame:
    """num_features, bucket, df, idf for every bucket, learned from training rows."""
    prepared = materialize(prepare(_comments(spark, folder)).select(ID, "side", "tokens"))
    train = prepared.filter(F.col("side") == "train")
    frames = []
    for m in WIDTHS:
        model = X.fit_idf(X.hashing_tf(train, "tokens", "tf", m), "tf", "tfidf")
        frames.append(X.idf_table(spark, model, m))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def comments_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """num_features, comment_id, side, bucket, value = tf * training idf.

    Tokens are computed once into the checkpoint folder and read by the three
    IDF fits and the three transforms."""
    prepared = materialize(prepare(_comments(spark, folder)).select(ID, "side", "tokens"))
    frames = []
    for m in WIDTHS:
        tf = X.hashing_tf(prepared, "tokens", "tf", m)
        model = X.fit_idf(tf.filter(F.col("side") == "train"), "tf", "tfidf")
        frames.append(
            X.explode_sparse(model.transform(tf), "tfidf", [ID, "side"]).select(
                F.lit(m).alias("num_features"), ID, "side", "bucket", "value"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def comments_w2v_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """token, occurrences over training rows, for tokens seen at least 5 times."""
    prepared = prepare(_comments(spark, folder))
    return X.token_occurrences(prepared.filter(F.col("side") == "train"), "tokens", 5)


W2V_VOCABULARY_SQL = f"""
WITH c AS (SELECT lower(coalesce(comment_text, '')) AS t FROM comments WHERE {_SIDE_SQL} = 'train'),
k AS (SELECT unnest({_TOKENS_EXPR}) AS token FROM c)
SELECT token, CAST(count(*) AS BIGINT) AS occurrences FROM k GROUP BY token HAVING count(*) >= 5
"""


def _with_word_vectors(prepared: DataFrame) -> DataFrame:
    """Add ``vector``, the average of a comment's word vectors, which are
    learned from training rows."""
    vectors = fit_word_vectors(prepared.filter(F.col("side") == "train"), "tokens", W2V_SIZE)
    return average_word_vectors(prepared, "tokens", vectors, "vector", W2V_SIZE)


def comments_word2vec_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, side, vector: the average of the comment's word vectors
    (unknown tokens count in the divisor; no tokens gives zeros)."""
    prepared = prepare(_comments(spark, folder)).select(ID, "side", "tokens")
    return _with_word_vectors(prepared).drop("tokens")


# ---------------------------------------------------------- classification


def _persist(df: DataFrame) -> DataFrame:
    """Cache and fill the cache now, so that concurrent fits read it rather
    than each recomputing it."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _tfidf_features(prepared: DataFrame, labels: Sequence[str], m: int, cached: list) -> DataFrame:
    """TF-IDF features at width m (IDF from training rows), cached."""
    tf = X.hashing_tf(prepared, "tokens", "tf", m)
    idf = X.fit_idf(tf.filter(F.col("side") == "train"), "tf", "features")
    feats = _persist(idf.transform(tf).select(ID, "side", *labels, "features"))
    cached.append(feats)
    return feats


def _w2v_features(prepared: DataFrame, labels: Sequence[str], cached: list) -> DataFrame:
    """Averaged word vectors (learned on training rows), cached."""
    averaged = _with_word_vectors(prepared.select(ID, "side", "tokens", *labels))
    feats = _persist(averaged.select(ID, "side", *labels, array_to_vector("vector").alias("features")))
    cached.append(feats)
    return feats


def _test_scores(settings: Sequence[tuple[dict, DataFrame]], labels: Sequence[str], strength: float = 0.0) -> DataFrame:
    """Fit one logistic model per (setting, label) on training rows, with an L2
    penalty of ``strength``, all fits side by side, and score the test rows:
    tags..., comment_id, label, score, truth."""
    tasks = []
    for _, feats in settings:
        train = feats.filter(F.col("side") == "train")
        train = fit_partitions(train, feats.count())
        tasks.extend((train, "features", l) for l in labels)
    models = C.fit_logistic_models(tasks, MAX_ITER, strength)
    frames = []
    for i, (tags, feats) in enumerate(settings):
        stage = C.scoring_model(models[i * len(labels) : (i + 1) * len(labels)])
        scored = C.positive_scores(stage.transform(feats.filter(F.col("side") == "test")), [ID], labels, with_truth=True)
        frames.append(scored.select(*[F.lit(v).alias(k) for k, v in tags.items()], ID, "label", "score", "truth"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _materialize(spark: SparkSession, df: DataFrame, job: str, cached: list) -> DataFrame:
    """Write a result table, release the caches it was built from, and return
    it as read back."""
    out = fresh_folder(spark, job)
    try:
        df.write.parquet(out)
    finally:
        for c in cached:
            c.unpersist()
    return spark.read.parquet(out)


def tfidf_auc(spark: SparkSession, comments: DataFrame, job: str = "comments_tfidf_auc") -> DataFrame:
    """num_features, label, auc of per-label TF-IDF logistic models."""
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    settings = [({"num_features": m}, _tfidf_features(cached[0], labels, m, cached)) for m in WIDTHS]
    scores = _test_scores(settings, labels)
    auc = C.roc_auc(scores, "score", "truth", ["num_features", "label"]).select("num_features", "label", "auc")
    return _materialize(spark, auc, job, cached)


def comments_tfidf_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Test ROC AUC per hashing width and label for TF-IDF logistic models."""
    return tfidf_auc(spark, _comments(spark, folder))


def word2vec_auc(spark: SparkSession, comments: DataFrame, job: str = "comments_word2vec_auc") -> DataFrame:
    """label, auc of per-label logistic models on averaged word vectors."""
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    scores = _test_scores([({}, _w2v_features(cached[0], labels, cached))], labels)
    auc = C.roc_auc(scores, "score", "truth", ["label"]).select("label", "auc")
    return _materialize(spark, auc, job, cached)


def comments_word2vec_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Test ROC AUC per label for logistic models on averaged word vectors."""
    return word2vec_auc(spark, _comments(spark, folder))


def featurizer_comparison(spark: SparkSession, comments: DataFrame) -> DataFrame:
    """featurizer, num_features, label, auc: TF-IDF at each width and
    Word2Vec on one split and one tokenization, written as one table."""
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    settings = [
        ({"featurizer": "tfidf", "num_features": m}, _tfidf_features(cached[0], labels, m, cached)) for m in WIDTHS
    ]
    settings.append(({"featurizer": "word2vec", "num_features": W2V_SIZE}, _w2v_features(cached[0], labels, cached)))
    scores = _test_scores(settings, labels)
    auc = C.roc_auc(scores, "score", "truth", ["featurizer", "num_features", "label"])
    return _materialize(spark, auc.select("featurizer", "num_features", "label", "auc"), "comments_featurizer_comparison", cached)


def featurizer_comparison_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The whole text job from a headed, quoted, multi-line comments CSV."""
    from tessera.plans.comments_csv import read_comments_csv

    comments, _ = read_comments_csv(spark, csv_path)
    return featurizer_comparison(spark, comments)


def _validates() -> Column:
    """Whether a training comment is held out: a quarter, by a hash of the id."""
    return F.conv(F.substring(F.md5(ID), 9, 8), 16, 10).cast("long") % 100 >= 75


def comments_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """label, num_features, strength, validation_auc, chosen, test_auc.

    A quarter of the training comments, by a hash of their id, validates every
    pair of hash width and penalty strength. Each label's best pair is fitted
    anew on all training comments and tested; of equals, the one with fewer
    features, then the stronger penalty, is best."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    inner = cached[0].filter(F.col("side") == "train").withColumn("side", F.when(_validates(), "test").otherwise("train"))
    by = ["label", "num_features", "strength"]

    def aucs(scores: Sequence[DataFrame]) -> dict[tuple, float | None]:
        auc = C.roc_auc(functools.reduce(DataFrame.unionByName, scores), "score", "truth", by)
        return {tuple(row[c] for c in by): row["auc"] for row in auc.collect()}  # one row per model

    try:
        features = {m: _tfidf_features(inner, labels, m, cached) for m in WIDTHS}
        tagged = lambda strength: [({"num_features": m, "strength": strength}, features[m]) for m in WIDTHS]
        validation = aucs([_test_scores(tagged(strength), labels, strength) for strength in STRENGTHS])
        best = {}
        for (label, m, strength), auc in validation.items():
            if auc is not None:
                best[label] = max(best.get(label, ()), (auc, -m, strength))
        chosen = {(label, -m, strength) for label, (_, m, strength) in best.items()}
        refits = {m: _tfidf_features(cached[0], labels, m, cached) for m in {m for _, m, _ in chosen}}
        tested = [_test_scores([({"num_features": m, "strength": s}, refits[m])], [label], s) for label, m, s in sorted(chosen)]
        test = aucs(tested) if tested else {}
    finally:
        for c in cached:
            c.unpersist()
    keys = itertools.product(labels, WIDTHS, STRENGTHS)
    rows = [(*key, validation.get(key), key in chosen, test.get(key)) for key in keys]
    return spark.createDataFrame(
        rows, "label string, num_features int, strength double, validation_auc double, chosen boolean, test_auc double"
    )


def comments_decision_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """label, cutoff, validation_f1, positives, negatives, flagged, hits,
    precision, recall: the score from which a comment is flagged, and how well that
    does on test comments.

    The cut-off gives the best F1 on training comments held out from the fit. Both
    are NULL, and nothing is flagged, without held-out positives or a model."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    fitted = (F.col("side") == "train") & ~_validates()
    parts = cached[0].withColumn("side", F.when(fitted, "train").otherwise("test"))
    scores = _test_scores([({}, _tfidf_features(parts, labels, SCORING_WIDTH, cached))], labels)
    scores = X.hash_split(_materialize(spark, scores, "comments_decision_scores", cached), ID)

    cutoffs = best_cutoffs(scores.filter(F.col("side") == "train"), ["label"]).withColumnRenamed("f1", "validation_f1")
    cutoffs = materialize(spark.createDataFrame([(label,) for label in labels], "label string").join(cutoffs, "label", "left"))
    flagged = F.col("score") >= F.col("cutoff")
    tested = scores.filter((F.col("side") == "test") & F.col("truth").isNotNull()).join(cutoffs, "label").groupBy("label").agg(
        F.count_if(F.col("truth") == 1).alias("positives"),
        F.count_if(F.col("truth") == 0).alias("negatives"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & (F.col("truth") == 1)).alias("hits"),
    )
    counted = cutoffs.join(tested, "label", "left").fillna(0, ["positives", "negatives", "flagged", "hits"])
    ratio = lambda of: F.col("hits") / F.nullif(of, F.lit(0))
    return counted.withColumn("precision", ratio("flagged")).withColumn("recall", ratio("positives"))


def comments_featurizer_significance(spark: SparkSession, folder: str) -> DataFrame:
    """label, positives, negatives, tfidf_auc, word2vec_auc, difference,
    std_error, low, high: whether averaged word vectors rank test comments better
    than TF-IDF, or whether the gap could be chance."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    features = {"tfidf": _tfidf_features(cached[0], labels, SCORING_WIDTH, cached), "word2vec": _w2v_features(cached[0], labels, cached)}
    scores = _test_scores([({"scorer": name}, feats) for name, feats in features.items()], labels)
    scores = _materialize(spark, scores.withColumnRenamed(ID, "id"), "comments_featurizer_scores", cached)
    compared = compare_auc(scores, "tfidf", "word2vec").withColumnsRenamed({"first_auc": "tfidf_auc", "second_auc": "word2vec_auc"})
    counted = spark.createDataFrame([(label,) for label in labels], "label string").join(compared, "label", "left")
    return counted.fillna(0, ["positives", "negatives"])


def comments_tfidf_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, label, score for test rows from width-2000 TF-IDF models."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    feats = _tfidf_features(cached[0], labels, SCORING_WIDTH, cached)
    scores = _test_scores([({}, feats)], labels).select(ID, "label", "score")
    return _materialize(spark, scores, "comments_tfidf_logistic_scores", cached)


def comments_word2vec_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id, label, score for test rows from word-vector models."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    cached = [_persist(prepare(comments).select(ID, "side", "tokens", *labels))]
    scores = _test_scores([({}, _w2v_features(cached[0], labels, cached))], labels).select(ID, "label", "score")
    return _materialize(spark, scores, "comments_word2vec_logistic_scores", cached)


def _length_long(comments: DataFrame) -> DataFrame:
    labels = labels_of(comments)
    score = F.coalesce(F.length(TEXT), F.lit(0)).cast("double")
    structs = [F.struct(F.lit(l).alias("label"), F.col(l).cast("int").alias("truth")) for l in labels]
    return comments.select(score.alias("score"), F.explode(F.array(*structs)).alias("__l")).select(
        "score", F.col("__l.label").alias("label"), F.col("__l.truth").alias("truth")
    )


def comments_length_auc(spark: SparkSession, folder: str) -> DataFrame:
    """label, positives, negatives, exact AUC of comment length as a score."""
    return C.roc_auc(_length_long(_comments(spark, folder)), "score", "truth", ["label"])


LENGTH_AUC_SQL = """
WITH l AS (
  SELECT label, value, score
  FROM (SELECT * EXCLUDE (comment_id, comment_text), CAST(coalesce(length(comment_text), 0) AS DOUBLE) AS score FROM comments)
  UNPIVOT (value FOR label IN (COLUMNS(* EXCLUDE (score))))
),
r AS (SELECT label, value, rank() OVER (PARTITION BY label ORDER BY score) AS lo,
             count(*) OVER (PARTITION BY label, score) AS ties FROM l),
s AS (SELECT label, count(*) FILTER (WHERE value = 1) AS P, count(*) FILTER (WHERE value = 0) AS N,
             sum(CASE WHEN value = 1 THEN lo + (ties - 1) / 2.0 END) AS R FROM r GROUP BY label)
SELECT label, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN (R - P * (P + 1) / 2.0) / (P * N) END AS auc
FROM s
"""


def comments_length_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """label, positives, negatives, AUC of comment length from a curve of
    about a thousand points."""
    return C.roc_auc_binned(_length_long(_comments(spark, folder)), "score", "truth", ["label"], bins=1000)


def comments_length_auc_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """side, label, positives, negatives and exact AUC of comment length on
    either side of the split, which shows how noisy the test side is."""
    split = X.hash_split(_comments(spark, folder), ID)
    labels = labels_of(_comments(spark, folder))
    rows = [_length_long(split.filter(F.col("side") == side).drop("side")).withColumn("side", F.lit(side)) for side in ("train", "test")]
    # every side and label has a row, also where no comment fell on that side
    every = spark.createDataFrame([(side, label) for side in ("train", "test") for label in labels], "side string, label string")
    known = rows[0].unionByName(rows[1]).unionByName(every, allowMissingColumns=True)
    return C.roc_auc(known, "score", "truth", ["side", "label"])


def comments_split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """comment_id and train_rows of every test comment whose tokens are also
    those of ``train_rows`` training comments."""
    prepared = prepare(_comments(spark, folder)).select(ID, "side", "tokens")
    train = prepared.filter(F.col("side") == "train").groupBy("tokens").agg(F.count("side").alias("train_rows"))
    return prepared.filter(F.col("side") == "test").join(train, "tokens").select(ID, "train_rows")


SPLIT_LEAKAGE_SQL = r"""
WITH s AS (
  SELECT comment_id, regexp_split_to_array(lower(coalesce(comment_text, '')), '[ \t\n\x0B\f\r]') AS tokens,
         ('0x' || substr(md5(comment_id), 1, 8))::BIGINT % 100 < 75 AS train
  FROM comments
),
t AS (SELECT tokens, count(*) AS train_rows FROM s WHERE train GROUP BY tokens)
SELECT comment_id, train_rows FROM s JOIN t USING (tokens) WHERE NOT train
"""


def comments_label_terms(spark: SparkSession, folder: str, places: int = 50) -> DataFrame:
    """label, place, token, positives, negatives, log_odds and z: the tokens of
    training comments that speak most clearly for each label.

    A token counts once per comment. ``log_odds`` compares the odds of finding it
    among positive and among negative comments, and ``z`` is that in standard
    errors, so that rare tokens need more evidence."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    train = prepare(comments).filter(F.col("side") == "train")
    numbers = lambda value: [F.count(F.when(F.col(label) == value, 1)).alias(f"{label} {value}") for label in labels]
    terms = train.select(F.explode(F.array_distinct("tokens")).alias("token"), *labels).filter("token != ''")
    counted = terms.groupBy("token").agg(*numbers(1), *numbers(0))
    totals = train.agg(*numbers(1), *numbers(0)).first()
    value = lambda label: F.struct(
        F.lit(label).alias("label"),
        F.col(f"{label} 1").alias("positives"),
        F.col(f"{label} 0").alias("negatives"),
        F.lit(totals[f"{label} 1"]).alias("all_positives"),
        F.lit(totals[f"{label} 0"]).alias("all_negatives"),
    )
    rows = counted.select("token", F.inline(F.array(*map(value, labels)))).filter("all_positives > 0 and all_negatives > 0")
    with_token = [F.col("positives") + 0.5, F.col("negatives") + 0.5]
    without = [F.col("all_positives") - F.col("positives") + 0.5, F.col("all_negatives") - F.col("negatives") + 0.5]
    log_odds = F.log(with_token[0]) - F.log(without[0]) - (F.log(with_token[1]) - F.log(without[1]))
    rows = rows.withColumn("log_odds", log_odds).withColumn("z", F.col("log_odds") / F.sqrt(sum(1 / n for n in with_token + without)))
    order = Window.partitionBy("label").orderBy(F.desc("z"), "token")
    ranked = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= places)
    return ranked.select("label", "place", "token", "positives", "negatives", "log_odds", "z")


# ------------------------------------------------------- saved classifiers


def scoring_pipeline(train: DataFrame, labels: Sequence[str], width: int = SCORING_WIDTH) -> PipelineModel:
    """A saved-ready ``PipelineModel`` from raw comment rows to per-label
    probabilities: fill text, tokenize, hash, IDF (fitted on ``train``), then
    one logistic model per label."""
    fill = SQLTransformer(statement=f"SELECT *, coalesce({TEXT}, '') AS __text FROM __THIS__")
    tok = Tokenizer(inputCol="__text", outputCol="tokens")
    htf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width)
    base = htf.transform(tok.transform(fill.transform(spread(train))))
    idf = X.fit_idf(base, "tf", "features")
    feats = _persist(idf.transform(base))
    try:
        models = C.fit_multilabel_logistic(fit_partitions(feats, feats.count()), "features", labels, MAX_ITER)
    finally:
        feats.unpersist()
    return PipelineModel(stages=[fill, tok, htf, idf, *models.stages])


def comments_multilabel_train_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the scoring pipeline on every labelled comment and save it.
    Returns, per label, the model folder and the training counts."""
    comments = _comments(spark, folder)
    labels = labels_of(comments)
    model = scoring_pipeline(comments, labels)
    path = fresh_folder(spark, "comment_classifiers")
    model.write().save(path)
    stats = comments.unpivot([ID], labels, "label", "value").groupBy("label").agg(
        F.count("value").alias("training_rows"),
        F.sum(F.when(F.col("value") == 1, 1).otherwise(0)).cast("long").alias("positives"),
    )
    return stats.select("label", F.lit(path).alias("model_path"), "training_rows", "positives")
