"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation scatters the
shingles over a circle, a second one, shifted step by step along the circle,
gives every coordinate of the signature: coordinate ``k`` is the least value
found ``k`` places after a shingle. Signatures are cut into bands, and documents
that agree in a band are candidates. Links are confirmed on the full sets.

Work stays bounded for groups of any size. Equal sets are one class with one
representative. Documents that share a band are compared with the smallest of
them first. Only bands whose documents are then still in several components are
compared further, block by block. Components are built from confirmed links alone,
so that chance matches never join unrelated documents into large clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import exact, window_hashes, word_hashes
from tessera.sources.storage import fresh_folder, materialize
from tessera.sources.tables import read_table

#: A pair of similarity 0.8 meets in at least one band with probability 1 - 3e-6.
BANDS, BAND_ROWS = 42, 6
CIRCLE_BITS = 20
SIMILAR_PERCENT = 80
#: Shingles, on average, of the documents of one block: 16 MB.
BLOCK_SHINGLES = 1 << 21
#: Tables of bands and links are stored in a file per so many documents, or one per task that runs at once.
DOCUMENTS_PER_FILE = 1 << 12

_COORDINATES = BANDS * BAND_ROWS
_ROWS_AT_ONCE = 512


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles. A text with fewer words
    is one shingle; without words the set is empty."""
    words = word_hashes(exact).of(text)
    if len(words):
        words = window_hashes(words, tuple(range(min(shingle_words, len(words)))))
    return np.unique(words)


def _circle() -> np.ndarray:
    """The second permutation, read from every place of the circle onwards."""
    values = np.random.default_rng(11).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[: _COORDINATES - 1]]), _COORDINATES)


def signature(shingles: np.ndarray, circle: np.ndarray) -> np.ndarray:
    places = (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - CIRCLE_BITS)  # the first permutation
    least = [circle[places[i : i + _ROWS_AT_ONCE]].min(axis=0) for i in range(0, len(places), _ROWS_AT_ONCE)]
    return np.minimum.reduce(least)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in coordinates.astype(np.uint64).reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + row
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    circle = _circle()
    for batch in batches:
        sizes, digests, keys = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py() or "", shingle_words)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(band_keys(signature(shingles, circle)) if len(shingles) else None)
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "bands": pa.array(keys, pa.list_(pa.int64())),
            }
        )


def _similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def _compare_pairs(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    last, b = None, np.zeros(0, np.uint64)
    for batch in batches:
        linked = []
        for first, text, first_text in zip(*batch.columns[1:], strict=True):
            if first != last:  # pairs with the same first document mostly follow one another
                last, b = first, shingle_set(first_text.as_py(), shingle_words)
            a = shingle_set(text.as_py(), shingle_words)
            linked.append(bool(_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
        yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(linked, pa.bool_()))


def _link_blocks(block: pa.Table, shingle_words: int) -> pa.Table:
    """Links between the open documents of one block and all of another that
    are needed to connect what is connected."""
    ids = block["doc_id"].to_numpy()
    sets = [shingle_set(text.as_py(), shingle_words) for text in block["text"]]
    searching = block["searching"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    targets = np.flatnonzero(block["target"].to_numpy())
    flat = np.concatenate([*(sets[t] for t in targets), np.zeros(0, np.uint64)])
    owner = np.repeat(targets, sizes[targets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    joined = list(range(len(ids)))  # each document's link towards the first of its group

    def first(x: int) -> int:
        while joined[x] != x:
            joined[x] = x = joined[joined[x]]
        return x

    links = []
    for x in np.flatnonzero(searching):
        low, high = (np.searchsorted(flat, sets[x], side) for side in ("left", "right"))
        found = high - low
        at = np.repeat(high - np.cumsum(found), found) + np.arange(found.sum())
        common = np.bincount(owner[at], minlength=len(ids))
        for y in np.flatnonzero(_similar(common, sizes[x], sizes)):
            if first(x) != first(y):
                joined[first(x)] = first(y)
                links.append((ids[x], ids[y]))
    a, b = zip(*links, strict=True) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_of_open(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Links between the documents of a band that lie in different components.

    ``members`` has ``band``, ``doc_id``, ``size`` and whether the document is one
    of the ``main`` component of its band. The others are dealt into blocks of about
    equal size, as is the main component; every block of others meets every block."""
    blocks = lambda which: F.ceil(F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES)
    parts = members.groupBy("band").agg(blocks(F.col("main")).alias("n_main"), blocks(~F.col("main")).alias("n_open"))
    dealt = members.join(parts, "band")
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("main"), F.col("n_main")).otherwise(F.col("n_open")))
    # an open document searches every block, and waits in its own for the other open blocks
    meetings = """if(main,
        transform(sequence(0L, n_open - 1), o -> struct(o as open_block, n_open + own as block, false as searching, true as target)),
        concat(
            transform(sequence(0L, n_open + n_main - 1), b -> struct(own as open_block, b as block, true as searching, b = own as target)),
            transform(filter(sequence(0L, n_open - 1), o -> o != own), o -> struct(o as open_block, own as block, false as searching, true as target))))"""
    dealt = dealt.withColumn("own", own).select("doc_id", "band", F.expr(meetings).alias("meetings"))
    meeting = dealt.join(texts, "doc_id").select("doc_id", "band", "text", F.inline("meetings"))
    return meeting.groupBy("band", "open_block", "block").applyInArrow(lambda block: _link_blocks(block, shingle_words), "a long, b long")


def _with_shared_bands(members: DataFrame, files: int) -> DataFrame:
    """``members`` with the bands of the same ``largest`` component as one, where
    that takes hardly more comparisons: its documents then meet the others once
    instead of once per band."""
    counts = [F.count(F.when(~F.col("main"), 1)).alias("others"), F.count("doc_id").alias("all")]
    comparisons = F.col("others") * F.col("all")
    apart = members.groupBy("largest", "band").agg(*counts).groupBy("largest").agg(F.sum(comparisons).alias("apart"))
    together = members.select("largest", "doc_id", "main").distinct().groupBy("largest").agg(*counts).select("largest", comparisons.alias("together"))
    shared = apart.join(together, "largest").select("largest", (F.col("together") <= 4 * F.col("apart")).alias("shared"))
    band = F.when(F.col("shared"), F.xxhash64("largest")).otherwise(F.col("band")).alias("band")
    return materialize(members.join(shared, "largest").select(band, "doc_id", "size", "main").distinct().coalesce(files))


def _links(buckets: DataFrame, texts: DataFrame, shingle_words: int, files: int = 1 << 16) -> DataFrame:
    """Confirmed links that connect all linked documents that share a band.
    ``buckets`` has ``band``, ``first`` (the smallest document of the band),
    ``doc_id`` and ``size``. What is stored of them takes at most so many ``files``."""

    def confirmed(pairs: DataFrame) -> DataFrame:
        others = texts.select(F.col("doc_id").alias("first"), F.col("text").alias("first_text"))
        both = pairs.join(texts, "doc_id").join(others, "first").select("doc_id", "first", "text", "first_text")
        return materialize(both.mapInArrow(lambda b: _compare_pairs(b, shingle_words), "a long, b long"))

    def apart_by(buckets: DataFrame, links: DataFrame) -> DataFrame:
        """Bands whose documents the links leave in several components."""
        found = connected_components(links).withColumnRenamed("node", "doc_id")
        placed = buckets.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        apart = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
        return materialize(placed.join(apart.select("band"), "band").coalesce(files))

    smallest = buckets.groupBy("doc_id").agg(F.min("first").alias("first")).filter("first < doc_id")
    links = confirmed(smallest)

    # compare the documents of other components than the band's first document with that one
    placed = apart_by(buckets, links)
    leading = placed.filter("doc_id = first").select("band", F.col("component").alias("leading"))
    apart = placed.join(leading, "band").filter("component != leading").select("doc_id", "first").distinct()
    links = links.unionByName(confirmed(apart.join(smallest, ["doc_id", "first"], "left_anti")))

    # what is left to compare are the others among themselves; bands with equal documents count once
    placed = apart_by(placed.drop("component"), links)
    rest = placed.filter("doc_id > first").groupBy("band").agg(
        F.min("component").alias("least"),
        F.max("component").alias("most"),
        F.mode("component", True).alias("largest"),
        F.struct(F.count("doc_id"), F.min("doc_id"), F.max("doc_id"), F.sum(F.xxhash64("doc_id").cast("decimal(38)"))).alias("documents"),
    )
    rest = rest.filter("least < most").groupBy("documents").agg(F.min_by("band", "band").alias("band"), F.min_by("largest", "band").alias("largest"))
    members = placed.filter("doc_id > first").join(rest.select("band", "largest"), "band")
    members = members.select("band", "largest", "doc_id", "size", (F.col("component") == F.col("largest")).alias("main"))
    members = _with_shared_bands(materialize(members.coalesce(files)), files)
    return links.unionByName(_links_of_open(members, texts, shingle_words))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest key among the documents it is linked to, directly or through
    others. Documents are linked if their shingle sets have a Jaccard
    similarity of at least 0.8.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Null texts and texts without words have no shingles and no links.
    Repeated rows are returned each, in the same component. A row without a key
    is in the component of an equal set that has one, else in none (null). Other
    columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(
        texts.mapInArrow(lambda b: _sketch(b, shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>")
    )
    files = max(docs.sparkSession.sparkContext.defaultParallelism, sketches.count() // DOCUMENTS_PER_FILE)
    classes = sketches.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    class_id = F.coalesce("class_id", "doc_id")
    bands = F.when(F.col("doc_id") == F.col("class_id"), F.col("bands")).alias("bands")  # one member stands for the class
    classed = materialize(sketches.join(classes, "digest", "left").select("doc_id", "n_shingles", class_id.alias("class_id"), bands).coalesce(files))

    buckets = classed.select("doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    buckets = materialize(buckets.join(shared.select("band", "first"), "band").coalesce(files))

    # texts are stored and shuffled rather than their sets, which are larger and can't be compressed
    folder = fresh_folder(docs.sparkSession, "near_dedup")
    in_bands = texts.join(buckets.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    in_bands.write.option("compression", "zstd").parquet(folder)
    stored = docs.sparkSession.read.schema("doc_id long, text string").parquet(folder)
    components = connected_components(_links(buckets, stored, shingle_words, files))

    joined = classed.join(components, classed["class_id"] == components["node"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are the first of their component, with all
    their columns. Rows without a key all stay."""
    found = near_duplicates(docs, shingle_words, id_col, text_col)
    first = found.filter("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["first_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-equal rows of the ``documents`` table, by shingles of
    two words."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
