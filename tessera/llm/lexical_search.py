"""Ranked search: the best documents for each query by the words they share.

One pass over the documents builds an inverted index of the words that the
queries hold, in shards of some thousand documents. A posting list is cut into
blocks of 256 neighbouring documents, for which the most a document can score is
known before the block is unpacked. Each shard ranks its documents by MaxScore:
lists of words that add much are read in full, until no document outside them can
reach the best so far; from then on the other lists are only looked up for
documents, and in blocks, that still can. The shards' best are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table

#: Words of queries (distinct per query) searched at once, about 50 MB; more
#: queries are searched part by part.
WORDS_AT_ONCE = 1 << 18
#: A shard ends after so many documents, or so many words that queries hold.
SHARD_DOCS, SHARD_WORDS = 1 << 15, 1 << 22
BLOCK_BITS = 8

#: Letters A-Z become lower case; ASCII characters that are no letter or digit separate terms.
_FORM = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_SHARD = pa.schema(
    [
        ("n_docs", pa.int64()),  # with a term
        ("n_terms", pa.int64()),
        ("doc_id", pa.list_(pa.int64())),
        ("length", pa.list_(pa.int64())),
        ("term", pa.list_(pa.int32())),
        ("n_postings", pa.list_(pa.int32())),
        ("n_blocks", pa.list_(pa.int32())),
        ("block", pa.list_(pa.int32())),
        ("block_postings", pa.list_(pa.int32())),
        ("block_most", pa.list_(pa.int64())),  # occurrences in a document
        ("block_shortest", pa.list_(pa.int64())),
        ("places", pa.binary()),  # within the block, one byte a posting
        ("occurrences", pa.binary()),  # one byte a posting; 255 and more are listed below
        ("many_at", pa.list_(pa.int64())),
        ("many", pa.list_(pa.int64())),
    ]
)


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_FORM).split()


class Query(NamedTuple):
    number: int
    item_id: int | None
    words: list[int]
    repeats: list[int]


def query_parts(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The queries with numbers for their words, in parts of about
    ``WORDS_AT_ONCE`` words."""
    numbers: dict[bytes, int] = {}
    part: list[Query] = []
    held = 0
    rows = queries.select(F.col(id_col).cast("long"), text_col).toLocalIterator()
    for number, (item_id, text) in enumerate(rows):
        words = Counter(terms(text or ""))
        part.append(Query(number, item_id, [numbers.setdefault(word, len(numbers)) for word in words], list(words.values())))
        held += len(words)
        if held >= WORDS_AT_ONCE:
            yield numbers, part
            numbers, part, held = {}, [], 0
    if numbers:
        yield numbers, part


def _packed(doc_ids: list[int | None], lengths: list[int], found: list[np.ndarray]) -> dict[str, object]:
    """A shard from its documents' lengths and the query words in each."""
    length = np.array(lengths, np.int64)
    doc = np.repeat(np.arange(len(found)), [len(words) for words in found])
    keys, occurrences = np.unique(np.concatenate(found).astype(np.int64) << 32 | doc, return_counts=True)
    word, doc = keys >> 32, keys & 0xFFFFFFFF
    starts = lambda *columns: np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])[: len(keys)])
    lists, blocks = starts(word), starts(word, doc >> BLOCK_BITS)
    sizes = lambda first, end: np.diff(np.append(first, end))
    over = lambda reduce, values: reduce.reduceat(values, blocks) if len(blocks) else values
    many = np.flatnonzero(occurrences >= 255)
    return {
        "n_docs": int((length > 0).sum()),
        "n_terms": int(length.sum()),
        "doc_id": doc_ids,
        "length": length,
        "term": word[lists],
        "n_postings": sizes(lists, len(keys)),
        "n_blocks": sizes(np.searchsorted(blocks, lists), len(blocks)),
        "block": doc[blocks] >> BLOCK_BITS,
        "block_postings": sizes(blocks, len(keys)),
        "block_most": over(np.maximum, occurrences),
        "block_shortest": over(np.minimum, length[doc]),
        "places": (doc & ((1 << BLOCK_BITS) - 1)).astype(np.uint8).tobytes(),
        "occurrences": np.minimum(occurrences, 255).astype(np.uint8).tobytes(),
        "many_at": many,
        "many": occurrences[many],
    }


def _index(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    doc_ids: list[int | None] = []
    lengths: list[int] = []
    found: list[np.ndarray] = []
    held = 0

    def shard() -> pa.RecordBatch:
        columns = _packed(doc_ids, lengths, found)
        return pa.record_batch([pa.array([columns[f.name]], f.type) for f in _SHARD], schema=_SHARD)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = terms(text.as_py() or "")
            known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
            doc_ids.append(doc_id)
            lengths.append(len(words))
            found.append(known[known >= 0])
            held += len(found[-1])
            if len(found) >= SHARD_DOCS or held >= SHARD_WORDS:
                yield shard()
                doc_ids, lengths, found, held = [], [], [], 0
    if found:
        yield shard()


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Shard:
    """Some documents with the posting lists of all query words in them."""

    def __init__(self, row: dict[str, pa.Scalar], n_docs: int, n_terms: int):
        values = {name: row[name].values for name in row if pa.types.is_list(row[name].type)}
        numbers = lambda name: values[name].to_numpy(zero_copy_only=False).astype(np.int64)
        self.doc_id = values["doc_id"].to_pylist()
        self.order = np.argsort(np.argsort(values["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), kind="stable"), kind="stable")
        damped = lambda length: 12 * (75 + 25 * length * n_docs // max(1, n_terms))
        self.damping = damped(numbers("length"))
        self.lists = dict(zip(numbers("term").tolist(), range(len(values["term"])), strict=True))
        self.first_block = np.concatenate([[0], np.cumsum(numbers("n_blocks"))])
        self.block, self.postings = numbers("block"), numbers("block_postings")
        self.first_posting = np.cumsum(self.postings) - self.postings
        self.block_bound = self.value(numbers("block_most"), damped(numbers("block_shortest")))
        self.list_bound = np.maximum.reduceat(self.block_bound, self.first_block[:-1]) if self.lists else self.block_bound
        self.places = np.frombuffer(row["places"].as_py(), np.uint8)
        self.occurrences = np.frombuffer(row["occurrences"].as_py(), np.uint8)
        self.many_at, self.many = numbers("many_at"), numbers("many")

    @staticmethod
    def value(occurrences: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """What a word adds before it is weighted: more for more occurrences,
        less in long documents."""
        return 1_000_000_000 * occurrences // (1000 * occurrences + damping)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks and what the word adds to each."""
        at = _ranges(self.first_posting[blocks], self.postings[blocks])
        docs = np.repeat(self.block[blocks] << BLOCK_BITS, self.postings[blocks]) + self.places[at]
        occurrences = self.occurrences[at].astype(np.int64)
        above = np.flatnonzero(occurrences == 255)
        occurrences[above] = self.many[np.searchsorted(self.many_at, at[above])]
        return docs, self.value(occurrences, self.damping[docs])

    def best(self, query: Query, weights: np.ndarray, k: int) -> list[tuple[int | None, int]]:
        """The ``k`` documents with the highest scores above 0, with these;
        among equal ones those with the smallest ids."""
        lists = [(self.lists[word], int(weights[word]) * n) for word, n in zip(query.words, query.repeats, strict=True) if word in self.lists]
        lists = sorted((int(self.list_bound[at]) * weight, at, weight) for at, weight in lists if weight)[::-1]
        rest = np.cumsum([0] + [bound for bound, _, _ in lists[::-1]])[::-1].tolist()  # all lists from here on
        scores = np.zeros(len(self.doc_id), np.int64)
        least = 1  # that a document must reach
        kth = lambda values: int(np.partition(values, -k)[-k]) if len(values) >= k else 0

        read = 0
        while read < len(lists) and rest[read] >= least:
            _, at, weight = lists[read]
            docs, values = self.unpack(np.arange(self.first_block[at], self.first_block[at + 1]))
            scores[docs] += weight * values
            least = max(least, kth(scores))
            read += 1

        open_docs = np.flatnonzero((scores > 0) & (scores + rest[read] >= least))
        for i in range(read, len(lists)):
            _, at, weight = lists[i]
            first, end = self.first_block[at], self.first_block[at + 1]
            block = first + np.searchsorted(self.block[first:end], open_docs >> BLOCK_BITS)
            there = self.block[np.minimum(block, end - 1)] == open_docs >> BLOCK_BITS
            bound = np.where(there, self.block_bound[np.minimum(block, end - 1)] * weight, 0)
            stays = scores[open_docs] + bound + rest[i + 1] >= least
            open_docs = open_docs[stays]
            docs, values = self.unpack(np.unique(block[stays & there]))
            scores[docs] += weight * values
            least = max(least, kth(scores[open_docs]))
        open_docs = open_docs[scores[open_docs] >= least]
        ranked = open_docs[np.lexsort((self.order[open_docs], -scores[open_docs]))][:k]
        return [(self.doc_id[doc], int(scores[doc])) for doc in ranked]


def word_weights(n_words: int, n_docs: int, found_in: dict[int, int]) -> np.ndarray:
    """Per query word, the more the fewer documents hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in.get(word, 0) + 1))) for word in range(n_words)])


def _search_part(docs: DataFrame, numbers: dict[bytes, int], queries: list[Query], k: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((numbers, queries))
    folder = fresh_folder(spark, "lexical_search")
    schema = from_arrow_schema(_SHARD)
    docs.mapInArrow(lambda batches: _index(batches, shared.value[0]), schema).write.parquet(folder)
    index = spark.read.schema(schema).parquet(folder)

    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    lists = index.select(F.inline(F.arrays_zip("term", "n_postings"))).groupBy("term").agg(F.sum("n_postings"))
    weights = spark.sparkContext.broadcast(word_weights(len(numbers), n_docs, dict(map(tuple, lists.collect()))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard({name: batch[name][i] for name in batch.schema.names}, n_docs, n_terms)
                rows = [(q.number, q.item_id, *found) for q in shared.value[1] for found in shard.best(q, weights.value, k)]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    return index.mapInArrow(search, "query long, item_id long, doc_id long, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z in lower case. A document scores more for rare terms, for several
    occurrences and for being short; terms that a query repeats count as often.
    Documents without a score above 0 are left out, equal scores are ranked by
    ``doc_id``, null first. Null texts hold no terms. Repeated documents are ranked
    each; each row of ``queries`` has its own ranking, also if rows repeat. Other
    columns are ignored; without documents or queries there are no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], "query long, item_id long, doc_id long, score long")
    for numbers, part in query_parts(queries, query_id_col, query_text_col):
        found = found.unionByName(_search_part(texts, numbers, part, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best rows of the ``documents`` table for each ``benchmark`` item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
