"""Find benchmark passages in training documents, also slightly altered ones.

Fixed masks pick some positions of a short window of words and ignore the
others. The hashes of all masked windows of the benchmark are a table, with which
those of the documents are joined. Around each hit the words of both texts are
compared one by one, so single replaced words neither hide a passage nor break it
up. A bitmap of the benchmark's hashes spares most documents' windows the join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import plain, window_hashes, word_hashes
from tessera.sources.storage import materialize
from tessera.sources.tables import read_table

#: A leak is a stretch of so many words, or a whole shorter item, of which this share is equal.
LEAK_WORDS, LEAK_SHARE = 13, 0.8
#: Positions compared in a window. At least one mask hits every leak of 8 to 13 words.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: Items of fewer words than the masks span leak by exact copies only.
MASKED_WORDS = 8
#: The bitmap has 2 to this power bits, 8 MB; large benchmarks only let more windows through to the join.
BITMAP_BITS = 26
#: Words compared on either side of the start of a window.
_BEFORE, _AFTER = LEAK_WORDS - 1, MASKED_WORDS + LEAK_WORDS - 1
_TEXTS_AT_ONCE = 256

#: Thai, Lao, Khmer, kana and Chinese characters stand for words, as these scripts set no spaces.
_UNSPACED = re.compile("([฀-໿ក-៿぀-ヿ㐀-鿿])")


def passage_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text; case and punctuation don't count."""
    text = text or ""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", text)
    return word_hashes(plain).of(text)


def _laid_out(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in one array, with so many zeros around each that
    no comparison reaches the next, and where each begins."""
    sizes = np.array([len(words) + _AFTER for words in texts])
    starts = _BEFORE + np.cumsum(sizes) - sizes
    flat = np.zeros(_BEFORE + int(sizes.sum()), np.uint64)
    for start, words in zip(starts, texts, strict=True):
        flat[start : start + len(words)] = words
    return flat, starts


def _windows(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, position and number of the text of every window within a text."""
    counts = np.maximum(0, sizes - mask[-1])
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    return window_hashes(flat, mask)[at] if len(at) else np.zeros(0, np.uint64), at, text


def _near(flat: np.ndarray, at: np.ndarray) -> pa.Array:
    around = flat[at[:, None] + np.arange(-_BEFORE, _AFTER)] if len(at) else np.zeros((0, _BEFORE + _AFTER), np.uint64)
    return pa.array([row.tobytes() for row in around], pa.binary())


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(first, _TEXTS_AT_ONCE)
            items = [passage_words(text.as_py()) for text in part["text"]]
            flat, starts = _laid_out(items)
            sizes = np.array([len(words) for words in items])
            short = set(sizes[(sizes > 0) & (sizes < MASKED_WORDS)].tolist())
            searches = [(mask, sizes >= MASKED_WORDS) for mask in MASKS] + [(tuple(range(n)), sizes == n) for n in short]
            for mask, which in searches:
                hashes, at, item = _windows(flat, starts, np.where(which, sizes, 0), mask)
                columns = {name: part[name].take(pa.array(item)) for name in ("number", "item_id")}
                columns |= {"hash": hashes.view(np.int64), "item_near": _near(flat, at), "item_words": sizes[item]}
                yield pa.record_batch(columns)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for each value of the hashes' leading bits, eight in a byte."""
    leading = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    bits = windows.select(F.shiftright(leading, 6).alias("word"), leading.bitwiseAND(63).cast("int").alias("bit")).distinct()
    words = bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    found = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for batch in words.toArrow().to_batches():  # at most as many rows as the bitmap has words
        found[batch["word"].to_numpy()] = batch["bits"].to_numpy()
    return found.view(np.uint8)


def _document_hits(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, masks: Sequence[tuple[int, ...]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            texts = [text.as_py() or "" for text in batch.column(0).slice(first, _TEXTS_AT_ONCE)]
            documents = [passage_words(text) for text in texts]
            flat, starts = _laid_out(documents)
            sizes = np.array([len(words) for words in documents])
            for mask in masks:
                hashes, at, text = _windows(flat, starts, sizes, mask)
                bit = hashes >> np.uint64(64 - BITMAP_BITS)
                hit = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                digests = {i: hashlib.md5(texts[i].encode()).digest() for i in set(text[hit].tolist())}
                digest = pa.array([digests[i] for i in text[hit].tolist()], pa.binary())
                yield pa.record_batch({"digest": digest, "hash": hashes[hit].view(np.int64), "near": _near(flat, at[hit])})


def equal_words(document: np.ndarray, item: np.ndarray, item_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of two arrays of neighbouring words: how many are equal, and
    whether a stretch of them makes a leak."""
    equal = (document == item) & (item != 0)
    sums = np.concatenate([np.zeros((len(equal), 1), int), np.cumsum(equal, axis=1)], axis=1)
    stretch = np.minimum(item_words, LEAK_WORDS)
    least = np.where(item_words < MASKED_WORDS, stretch, LEAK_SHARE * stretch)
    # a shorter item lies within the compared words as a whole
    best = np.where(item_words < LEAK_WORDS, sums[:, -1], (sums[:, LEAK_WORDS:] - sums[:, :-LEAK_WORDS]).max(axis=1, initial=0))
    return sums[:, -1], best >= least


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = lambda name: np.frombuffer(b"".join(batch[name].to_pylist()), np.uint64).reshape(-1, _BEFORE + _AFTER)
        equal, leaks = equal_words(words("near"), words("item_near"), batch["item_words"].to_numpy())
        columns = {name: batch[name] for name in ("digest", "number", "item_id")} | {"equal_words": equal, "item_words": batch["item_words"]}
        yield pa.record_batch(columns).filter(pa.array(leaks))


def leaking_texts(texts: DataFrame, benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``digest`` (MD5) of each text that holds an item, with the item's row
    ``number``, ``item_id``, ``equal_words`` and ``item_words``. ``texts`` has one column."""
    items = benchmark.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    schema = "number long, item_id long, hash long, item_near binary, item_words long"
    windows = materialize(items.mapInArrow(_item_windows, schema))
    short = windows.filter(F.col("item_words") < MASKED_WORDS).select("item_words").distinct().collect()  # fewer than the masks span
    masks = list(dict.fromkeys([*MASKS, *(tuple(range(row[0])) for row in short)]))
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(windows))
    hits = texts.mapInArrow(lambda batches: _document_hits(batches, bitmap.value, masks), "digest binary, hash long, near binary")
    hits = materialize(hits)  # searched and verified by one Python worker per task, not two that both keep their memory
    verified = hits.join(windows, "hash").mapInArrow(_verify, "digest binary, number long, item_id long, equal_words long, item_words long")
    return verified.groupBy("digest", "number").agg(F.max("item_id").alias("item_id"), F.max("equal_words").alias("equal_words"), F.max("item_words").alias("item_words"))


def _digest(text_col: str):
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item that leaked into it: ``doc_id``,
    ``item_id``, ``equal_words`` (the most around one hit) and ``item_words``.

    Case and punctuation don't count; characters of scripts without spaces are
    words. Items of fewer than eight words leak as exact copies. Null and empty
    texts and items leak nothing; repeated documents and items are reported each;
    other columns are ignored; without documents or items there are no rows.
    """
    leaks = materialize(leaking_texts(docs.select(text_col), benchmark, item_id_col, item_text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), _digest(text_col).alias("digest"))
    return texts.join(leaks, "digest").select("doc_id", "item_id", "equal_words", "item_words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no benchmark item leaked into, with all their
    columns; null and empty texts stay."""
    leaks = materialize(leaking_texts(docs.select(text_col), benchmark, item_id_col, item_text_col).select("digest").distinct())
    return docs.join(leaks, _digest(text_col) == leaks["digest"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
