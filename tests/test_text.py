import itertools
import math
import random

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from tessera.operators import text as X
from tessera.plans import comments
from tessera.sources.tables import spread

from conftest import assert_matches_sql


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([("A  b\nC, ",), (" a",), ("",), ("  ",)], "t string")
    got = [r["tokens"] for r in X.tokenize(df, "t").collect()]
    assert got == [["a", "", "b", "c,"], ["", "a"], [""], []]


def test_hash_buckets(spark):
    df = spark.createDataFrame([(["a"],), (["the"],), (["hello"],), (["über"],)], "w array<string>")
    tf = X.hashing_tf(df, "w", "tf", 1000)
    got = [r["bucket"] for r in X.explode_sparse(tf, "tf", []).collect()]
    assert got == [467, 17, 889, 954]


def test_collisions_add_and_counts(spark):
    df = spark.createDataFrame([(["a", "a", "b"],)], "w array<string>")
    rows = X.explode_sparse(X.hashing_tf(df, "w", "tf", 1), "tf", []).collect()
    assert [(r["bucket"], r["value"]) for r in rows] == [(0, 3.0)]


def test_idf_by_hand(spark):
    # three documents: bucket 0 in all, bucket 1 in one, bucket 2 in none
    df = spark.createDataFrame([(["x"],), (["x", "y"],), (["x"],)], "w array<string>")
    htf = HashingTF(inputCol="w", outputCol="tf", numFeatures=8)
    tf = htf.transform(df)
    model = X.fit_idf(tf, "tf", "tfidf")
    table = {r["bucket"]: r["idf"] for r in X.idf_table(spark, model, 8).collect()}
    bx = htf.indexOf("x")
    by = htf.indexOf("y")
    other = next(b for b in range(8) if b not in (bx, by))
    assert table[bx] == pytest.approx(0.0)
    assert table[by] == pytest.approx(math.log(2))
    assert table[other] == pytest.approx(math.log(4))


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_split_is_stable_and_disjoint(spark, sf001):
    a = comments.comments_split(spark, sf001)
    b = comments.comments_split(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("comment_id").agg(F.countDistinct("side").alias("k")).filter("k > 1").count() == 0
    share = a.filter("side = 'test'").count() / a.count()
    assert 0.15 < share < 0.35


def test_fill_text_leaves_labels(spark, odd):
    raw = spark.read.parquet(f"{odd}/comments.parquet")
    filled = comments.comments_fill_text(spark, odd)
    assert filled.filter(F.col("comment_text").isNull()).count() == 0
    assert filled.filter(F.col("abusive").isNull()).count() == raw.filter(F.col("abusive").isNull()).count()


def test_label_long_grows_with_label_columns(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/comments.parquet")
    wider = raw.withColumn("extra", F.lit(1))
    assert X.labels_long(wider, "comment_id", "comment_text").count() == raw.count() * 7


def test_idf_never_sees_test_rows(spark, sf001):
    base = comments.comments_idf(spark, sf001).filter("num_features = 500")
    raw = spark.read.parquet(f"{sf001}/comments.parquet")
    split = X.hash_split(raw, "comment_id")
    # change every test row's text: the training-only IDF must not move
    changed = split.withColumn("comment_text", F.when(F.col("side") == "test", F.lit("zzz qqq")).otherwise(F.col("comment_text"))).drop("side")
    prepared = comments.prepare(changed)
    tf = X.hashing_tf(prepared.filter("side = 'train'"), "tokens", "tf", 500)
    again = X.idf_table(spark, X.fit_idf(tf, "tf", "out"), 500)
    assert base.exceptAll(again).count() == 0


def test_label_without_training_values_has_no_auc(spark):
    """Made-up comments, one label unknown throughout and one on the training side."""
    rows = [(f"{i:016x}", f"word{i % 7} and more", i % 2, None) for i in range(200)]
    table = spark.createDataFrame(rows, "comment_id string, comment_text string, known int, unknown int")
    late = F.when(X.hash_bucket("comment_id") >= 75, F.col("known"))
    table = table.withColumn("late", late)
    aucs = {r["label"]: r["auc"] for r in comments.word2vec_auc(spark, table).collect()}
    assert aucs.keys() == {"known", "unknown", "late"}
    assert aucs["known"] is not None and aucs["unknown"] is None and aucs["late"] is None
    compared = comments.featurizer_comparison(spark, table).collect()
    assert len(compared) == 12
    assert all((r["auc"] is None) == (r["label"] != "known") for r in compared)


def test_classifiers_separate_planted_text(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 3 == 0
        words = [rng.choice(["nice", "good", "fine", "calm"]) for _ in range(6)]
        if toxic:
            words[rng.randrange(6)] = "awful"
        rows.append((f"{i:016x}", " ".join(words), int(toxic), int(not toxic)))
    df = spark.createDataFrame(rows, "comment_id string, comment_text string, toxic int, polite int")
    auc = {(r["num_features"], r["label"]): r["auc"] for r in comments.tfidf_auc(spark, df, "test_tfidf_auc").collect()}
    assert len(auc) == 6 and all(v > 0.95 for v in auc.values())


@pytest.mark.parametrize(
    "job, sql",
    [
        (comments.comments_fill_text, comments.FILL_TEXT_SQL),
        (comments.comments_label_long, comments.LABEL_LONG_SQL),
        (comments.comments_split, comments.SPLIT_SQL),
        (comments.comments_tokens, comments.TOKENS_SQL),
        (comments.comments_token_counts, comments.TOKEN_COUNTS_SQL),
        (comments.comments_label_prevalence, comments.LABEL_PREVALENCE_SQL),
        (comments.comments_w2v_vocabulary, comments.W2V_VOCABULARY_SQL),
        (comments.comments_length_auc, comments.LENGTH_AUC_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_comment_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_hashed_counts_sum_to_token_counts(spark, odd):
    tf = comments.comments_hashed_tf(spark, odd)
    sums = tf.groupBy("num_features", "comment_id").agg(F.sum("tf").alias("s"))
    counts = comments.comments_token_counts(spark, odd).groupBy("comment_id").agg(F.sum("tokens").alias("t"))
    # repeated comment ids are copies, so compare per id over all their rows
    per_id = sums.groupBy("num_features", "comment_id").agg(F.sum("s").alias("s"))
    joined = per_id.join(counts, "comment_id")
    assert joined.filter(F.col("s") != F.col("t")).count() == 0
    assert {r["num_features"] for r in tf.select("num_features").distinct().collect()} == {500, 1000, 2000}


def test_tfidf_is_tf_times_training_idf(spark, sf001):
    tf = comments.comments_hashed_tf(spark, sf001)
    idf = comments.comments_idf(spark, sf001)
    tfidf = comments.comments_tfidf(spark, sf001)
    want = tf.join(F.broadcast(idf), ["num_features", "bucket"]).select(
        "num_features", "comment_id", "bucket", (F.col("tf") * F.col("idf")).alias("want")
    )
    got = tfidf.groupBy("num_features", "comment_id", "bucket").agg(F.first("value").alias("value"))
    joined = got.join(want.dropDuplicates(["num_features", "comment_id", "bucket"]), ["num_features", "comment_id", "bucket"])
    assert joined.count() == got.count()
    assert joined.filter(F.abs(F.col("value") - F.col("want")) > 1e-9).count() == 0
    assert idf.groupBy("num_features").count().orderBy("num_features").collect()[0]["count"] == 500


def test_binned_length_auc_is_close_to_exact(spark, sf001):
    exact = {r["label"]: r for r in comments.comments_length_auc(spark, sf001).collect()}
    binned = {r["label"]: r for r in comments.comments_length_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for k in exact:
        assert (exact[k]["positives"], exact[k]["negatives"]) == (binned[k]["positives"], binned[k]["negatives"])
        if exact[k]["auc"] is None:
            assert binned[k]["auc"] is None
        else:
            assert abs(exact[k]["auc"] - binned[k]["auc"]) <= 0.01


def _murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_tf_matches_plain_murmur3(spark, sf001):
    from collections import Counter

    tokens = {r["comment_id"]: r["tokens"] for r in comments.comments_tokens(spark, sf001).collect()}
    got = {}
    for r in comments.comments_hashed_tf(spark, sf001).collect():
        got[(r["num_features"], r["comment_id"], r["bucket"])] = r["tf"]
    want = {}
    for cid, toks in tokens.items():
        for m in (500, 1000, 2000):
            counts = Counter(_murmur3_x86_32(t.encode("utf-8")) % m for t in toks)
            for b, c in counts.items():
                want[(m, cid, b)] = float(c)
    # repeated comment ids are copies with identical tokens
    assert set(got) == set(want)
    assert all(got[k] == want[k] for k in want)


def test_model_selection(spark, sf001):
    rows = comments.comments_model_selection(spark, sf001).collect()
    labels = {r["label"] for r in rows}
    assert len(rows) == 9 * len(labels)
    plain = {(r["label"], r["num_features"]): r["auc"] for r in comments.comments_tfidf_auc(spark, sf001).collect()}
    for label in labels:
        known = [r for r in rows if r["label"] == label and r["validation_auc"] is not None]
        best = max(known, key=lambda r: (r["validation_auc"], -r["num_features"], r["strength"]), default=None)
        assert [r for r in rows if r["label"] == label and r["chosen"]] == ([best] if best else [])
        assert all(r["test_auc"] is None for r in rows if r["label"] == label and not r["chosen"])
        if best and best["strength"] == 0:
            assert best["test_auc"] == pytest.approx(plain[label, best["num_features"]], abs=0.02)


def test_rows_of_one_row_group_are_dealt_evenly(spark, scratch):
    """A file is split by bytes, but one task reads all of its only row group."""
    spark.range(4000).coalesce(1).write.parquet(f"{scratch}/one")
    slots = spark.sparkContext.defaultParallelism
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "256")
        dealt = spread(spark.read.parquet(f"{scratch}/one")).groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in dealt) <= 4000 // slots + slots
        assert spread(spark.range(4000), 2, 100).rdd.getNumPartitions() == 40
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
