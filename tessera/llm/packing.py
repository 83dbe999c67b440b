"""Pack documents into training sequences of a fixed length.

Every partition keeps a fixed number of open windows. A document is cut into
full windows and a rest; the rest goes to the open window it fits best, and if
it fits none, the fullest window is emitted and a new one opened. The windows
still open at the end of the partitions are merged: their pieces are laid end
to end and cut anew, so only the last sequence of all is partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import text_encoder, tokenizer_file
from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
#: Sequences merged from leftovers are numbered from here.
FIRST_MERGED = 1 << 62

_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("left_over", pa.bool_()),
    ]
)
_PIECE_DDL = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, left_over boolean"
)
_BATCH_TOKENS = 1 << 21


class _Window:
    """An open window: its pieces and its free room."""

    def __init__(self, sequence_id: int, room: int):
        self.sequence_id, self.free, self.filled, self.pieces = sequence_id, room, 0, []

    def add(self, doc_id: int, start: int, ids: bytes, doc_tokens: int) -> None:
        n = len(ids) // 4
        self.pieces.append((doc_id, start, n, ids, doc_tokens, self.sequence_id, self.filled))
        self.filled, self.free = self.filled + n, self.free - n

    def rows(self, left_over: bool) -> list[tuple]:
        return [(*piece, left_over) for piece in self.pieces]


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int, open_windows: int
) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(tokenizer).encode
    end = end_id.to_bytes(4, "little")
    serial = count(TaskContext.get().partitionId() << 33)
    windows: list[_Window] = []
    rows: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in _PIECE]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PIECE, strict=True)], schema=_PIECE)

    for docs in batches:
        for doc_id, text in zip(docs.column(0).to_pylist(), docs.column(1), strict=True):
            ids = encode(text.as_py() or "") + end
            tokens = len(ids) // 4
            rest = tokens - tokens % length
            for start in range(0, rest, length):
                full = _Window(next(serial), length)
                full.add(doc_id, start, ids[4 * start : 4 * (start + length)], tokens)
                rows += full.rows(False)
            if rest < tokens:
                fitting = [w for w in windows if w.free >= tokens - rest]
                if fitting:
                    window = min(fitting, key=lambda w: w.free)
                else:
                    if len(windows) == open_windows:
                        fullest = min(windows, key=lambda w: w.free)
                        windows.remove(fullest)
                        rows += fullest.rows(False)
                    window = _Window(next(serial), length)
                    windows.append(window)
                window.add(doc_id, rest, ids[4 * rest :], tokens)
                if not window.free:
                    windows.remove(window)
                    rows += window.rows(False)
            held += tokens
            if held > _BATCH_TOKENS:
                yield batch()
                rows, held = [], 0
    for window in windows:
        rows += window.rows(True)
    yield batch()


def _merge(left_over: DataFrame, length: int) -> DataFrame:
    """Lay the pieces of all open windows end to end and cut them every
    ``length`` tokens. Only one total per partition is summed globally."""
    part = F.shiftright("sequence_id", 33)
    pieces = left_over.withColumn("part", part)
    order = Window.partitionBy("part").orderBy("sequence_id", "offset")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("part").agg(F.sum("length").alias("tokens"))
    bases = bases.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    at = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    placed = pieces.withColumn("at", at).join(bases, "part").withColumn("at", F.col("at") + F.col("base"))
    window = F.explode(F.expr(f"sequence(at div {length}, (at + length - 1) div {length})"))
    cut = placed.withColumn("window", window)
    low = F.greatest(F.col("at"), F.col("window") * length)
    high = F.least(F.col("at") + F.col("length"), (F.col("window") + 1) * length)
    cut = cut.withColumns({"low": low, "high": high})
    skipped = F.col("low") - F.col("at")
    return cut.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        (F.col("high") - F.col("low")).alias("length"),
        F.expr("substring(ids, cast(4 * (low - at) + 1 as int), cast(4 * (high - low) as int))").alias("ids"),
        "doc_tokens",
        (F.lit(FIRST_MERGED) + F.col("window")).alias("sequence_id"),
        (F.col("low") - F.col("window") * length).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    length: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    Per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the end token), ``sequence_id`` and ``offset`` in that sequence. Every
    token of every document, the end token included, lies in exactly one piece.

    A null or empty text is one end token. Repeated rows are packed each; other
    columns are ignored; an empty table gives no rows. The pieces are written
    once to the session's shared work folder, so a lost executor repeats only
    its own partition.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    folder = fresh_folder(spark, "packing")
    packed = texts.mapInArrow(lambda b: _pack_partition(b, tokenizer, end_id, length, open_windows), _PIECE_DDL)
    packed.write.option("compression", "zstd").partitionBy("left_over").parquet(folder)
    pieces = spark.read.schema(_PIECE_DDL).parquet(folder)
    emitted = pieces.filter(~F.col("left_over")).drop("left_over")
    return emitted.unionByName(_merge(pieces.filter("left_over").drop("left_over"), length))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table and describe every piece, with a checksum
    of its ids in place of the ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
