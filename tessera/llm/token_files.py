"""Flat files of token ids that a training job maps into memory.

A folder of token files holds, per shard, ``<name>.bin`` with the ids as flat
unsigned integers and ``<name>.idx`` with one record of two 64-bit numbers per
document: its key and the shard's ids up to its end. The ``shards`` table gives
each shard's file name and its base, the ids of all shards before it. Shards
follow the order of the document keys.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import text_encoder, tokenizer_file
from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table

INDEX = np.dtype([("doc_id", "<i8"), ("end", "<u8")])
#: Stands in the index for a document without a key.
NO_KEY = np.iinfo(np.int64).min


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a Spark path such as ``file:/a``,
    ``/a``, ``hdfs://host/a`` or ``s3://bucket/a``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _mapped(path: str) -> pa.Buffer:
    """A file's bytes: memory-mapped where it lies on a mounted disk."""
    store, inside = file_system(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(inside).read_buffer()
    with store.open_input_file(inside) as file:
        return file.read_buffer()


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Write one partition as one shard. Each attempt at a task writes files of
    its own; only the attempt whose row is kept is ever read."""
    encode = text_encoder(tokenizer).encode
    end = end_id.to_bytes(4, "little")
    shard = TaskContext.get().partitionId()
    name = f"{shard:06d}-{uuid.uuid4().hex}"
    store, inside = file_system(folder)
    out, keys, ends, written = None, [], [], 0
    for docs in batches:
        for doc_id, text in zip(docs.column(0).to_pylist(), docs.column(1), strict=True):
            ids = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
            if out is None:
                out = store.open_output_stream(f"{inside}/{name}.bin")
            out.write(ids.astype(dtype).tobytes())
            written += len(ids)
            keys.append(NO_KEY if doc_id is None else doc_id)
            ends.append(written)
    if out is not None:
        out.close()
        index = np.empty(len(keys), INDEX)
        index["doc_id"], index["end"] = keys, ends
        with store.open_output_stream(f"{inside}/{name}.idx") as file:
            file.write(index.tobytes())
        yield pa.record_batch({"shard": [shard], "name": [name], "tokens": [written]})


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    dtype: str = "<u2",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending
    order of the document key.

    ``dtype`` is the unsigned type of the files (``<u2`` holds vocabularies of
    up to 65,536 ids, ``<u4`` all others). A null text counts as empty;
    documents without a key come first; repeated keys are written each; other
    columns are ignored; an empty table gives a folder without shards.
    """
    spark = docs.sparkSession
    store, inside = file_system(folder)
    store.create_dir(inside, recursive=True)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(
        lambda b: _write_shard(b, folder, tokenizer, end_id, dtype), "shard long, name string, tokens long"
    )
    shards.write.parquet(f"{folder}/written")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")
    # one row per shard, however large the shards are
    written = spark.read.parquet(f"{folder}/written")
    written.select("shard", "name", base, F.lit(dtype).alias("dtype")).write.parquet(f"{folder}/shards")


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        for shard in shards.to_pylist():
            ids = np.frombuffer(_mapped(f"{folder}/{shard['name']}.bin"), shard["dtype"])
            index = np.frombuffer(_mapped(f"{folder}/{shard['name']}.idx"), INDEX)
            ends = index["end"].astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            for low in range(0, len(index), 1000):
                part = slice(low, low + 1000)
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part], strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(index["doc_id"][part], mask=index["doc_id"][part] == NO_KEY),
                        "start": starts[part] + shard["base"],
                        "ids": pa.array(own, pa.binary()),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (the ids of
    all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    shards = spark.read.parquet(f"{folder}/shards")
    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInArrow(lambda b: _read_shards(b, folder), "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files, read the files back and
    describe every document found in them."""
    target = fresh_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    read = read_token_files(spark, target)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
