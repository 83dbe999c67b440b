"""The prefix tree of all conversations: what they share, turn by turn.

Turns become numbers of a dictionary, conversations sequences of numbers. The
distinct sequences are dealt into ranges; each range is cut into shards that fit
in memory, and each shard builds a ternary search tree, balanced by inserting the
median first. One pass over its nodes, from the last to the first, adds up
members, leaves and word counts. Only nodes on the border between two shards
exist in several; all their figures are sums, so they are merged by a group-by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.operators.numbering import row_positions
from tessera.sources.storage import fresh_folder, materialize

#: Turns whose tree is held in memory at once (about 300 MB).
SHARD_TURNS = 1 << 19
#: For a side of a shard on which no other one follows.
NO_NEIGHBOUR = -1

WORD = r"[^\\x20\\x09-\\x0D]+"
_LONGS = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "member_tokens", "own_tokens")
_NODE = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *((c, pa.int64()) for c in _LONGS), ("ends_sha256", pa.string())])


class Sequence(NamedTuple):
    """A distinct sequence of turns and the conversations that consist of it."""

    turns: np.ndarray
    tokens: np.ndarray
    n_convs: int
    conv_id: int | None
    ends_sha256: str


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1 in an order that keeps a search tree balanced."""
    open_ranges = [(0, n)]
    while open_ranges:
        low, high = open_ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ranges += (middle + 1, high), (low, middle)


class TernaryTree:
    """Ternary search tree over sequences of numbers. Every node is one node of
    the prefix tree; node 0 is the root, which holds no turn."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.tokens = [-1], [-1], [0], [0]
        self.less, self.more, self.next = [0], [0], [0]

    def _add(self, parent: int, turn: int, tokens: int) -> int:
        for column, value in (
            (self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.tokens, tokens),
            (self.less, 0), (self.more, 0), (self.next, 0),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], tokens: list[int]) -> int:
        """The node at which the sequence ends."""
        at = 0
        for turn, size in zip(turns, tokens, strict=True):
            branch, came_from = self.next, at
            while (node := branch[came_from]) and self.turn[node] != turn:
                branch, came_from = (self.less if turn < self.turn[node] else self.more), node
            if not node:
                node = branch[came_from] = self._add(at, turn, size)
            at = node
        return at

    def path(self, end: int) -> list[int]:
        """The nodes from the root to ``end``."""
        found = [end]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def shard_nodes(shard: list[Sequence], before: int, after: int) -> dict[str, list]:
    """The prefix tree's nodes over the sorted sequences of a shard.

    ``before`` and ``after`` are the numbers of turns that the first sequence
    shares with the one before it and the last with the one after it. Nodes up to
    there get a key, under which other shards have them too; those of the shards
    before count as known and add neither to ``own_tokens`` nor to the children.
    """
    tree = TernaryTree()
    ends = {}
    for i in median_first(len(shard)):
        ends[tree.insert(shard[i].turns.tolist(), shard[i].tokens.tolist())] = i
    size = len(tree.turn)

    keys: list[bytes | None] = [None] * size
    known = [False] * size
    for sequence, shared in ((shard[0], before), (shard[-1], after)):
        digest, node = hashlib.sha256(), 0
        keys[0] = digest.digest()
        for depth, turn in enumerate(sequence.turns[: max(0, shared)].tolist(), 1):
            node = tree.next[node]
            while tree.turn[node] != turn:
                node = tree.less[node] if turn < tree.turn[node] else tree.more[node]
            digest.update(turn.to_bytes(8, "little"))
            keys[node] = digest.copy().digest()
            known[node] |= depth <= before and sequence is shard[0]
    last_end = next(node for node, i in ends.items() if i == len(shard) - 1)

    conv_id: list[int | None] = [None] * size
    n_convs, n_children, n_leaves, member_tokens, own_tokens = ([0] * size for _ in range(5))
    has_child = [False] * size
    for node in range(size - 1, -1, -1):  # every node comes after its parent
        if node in ends:
            sequence = shard[ends[node]]
            n_convs[node] += sequence.n_convs
            conv_id[node] = _least(conv_id[node], sequence.conv_id)
            goes_on = has_child[node] or (node == last_end and after == len(shard[-1].turns))
            n_leaves[node] += not goes_on
        member_tokens[node] += n_convs[node] * tree.tokens[node]
        own_tokens[node] += 0 if known[node] else tree.tokens[node]
        if node:
            parent = tree.parent[node]
            has_child[parent] = True
            conv_id[parent] = _least(conv_id[parent], conv_id[node])
            n_children[parent] += not known[node]
            for column in (n_convs, n_leaves, member_tokens, own_tokens):
                column[parent] += column[node]
    return {
        "key": keys,
        "parent_key": [keys[parent] if node else None for node, parent in enumerate(tree.parent)],
        "depth": tree.depth,
        "conv_id": conv_id,
        "parent_conv_id": [conv_id[parent] if node else None for node, parent in enumerate(tree.parent)],
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "member_tokens": member_tokens,
        "own_tokens": own_tokens,
        "ends_sha256": [shard[ends[node]].ends_sha256 if node in ends else None for node in range(size)],
    }


def shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    """Number of turns with which both sequences begin."""
    n = min(len(a), len(b))
    different = np.flatnonzero(a[:n] != b[:n])
    return int(different[0]) if len(different) else n


def shards(sequences: Iterator[Sequence], before: int, after: int, shard_turns: int) -> Iterator[tuple[list[Sequence], int, int]]:
    """Cut sorted sequences into shards of about ``shard_turns`` turns, each with
    the turns it shares with its neighbours."""
    shard: list[Sequence] = []
    held = 0
    for sequence in sequences:
        if held >= shard_turns:
            shared = shared_turns(shard[-1].turns, sequence.turns)
            yield shard, before, shared
            shard, held, before = [], 0, shared
        shard.append(sequence)
        held += len(sequence.turns) + 1
    if shard:
        yield shard, before, after


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group of equal sequences, from its members in ascending order: their
    number, the smallest and the hash of their list, of which nothing is held."""
    schema = pa.schema([("sequence", pa.binary()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    last, n, least, digest = None, 0, None, hashlib.sha256()
    for batch in batches:
        rows = []
        for sequence, conv_id in zip(batch["sequence"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if sequence != last:
                if n:
                    rows.append((last, n, least, digest.hexdigest()))
                last, n, least, digest = sequence, 0, None, hashlib.sha256()
            n += 1
            if conv_id is not None:
                digest.update(b"%d" % conv_id if least is None else b",%d" % conv_id)
                least = conv_id if least is None else least
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
    if n:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (last, n, least, digest.hexdigest()), strict=True))], schema)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: ``conv_id``, its ``turns`` in order, as numbers of a
    dictionary of all distinct turns, and the ``tokens`` (words) of each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.expr(f"regexp_count(coalesce(text, ''), '{WORD}')").cast("long").alias("tokens"),
    )
    numbers = row_positions(turns.select("content").distinct(), "content", "number")
    numbered = turns.join(numbers, "content").select("conv_id", F.struct("turn", "number", "tokens").alias("entry"))
    if conversations is not None:
        empty = F.lit(None).cast(numbered.schema["entry"].dataType).alias("entry")
        numbered = numbered.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), empty))
    ordered = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return ordered.select("conv_id", F.col("entries.number").alias("turns"), F.col("entries.tokens").alias("tokens"))


def _range_edges(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """Per range, how many turns its first and last sequence share with their
    neighbours in other ranges: two numbers for each partition."""
    edges = ranges.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("range")
    equal = "array_position(zip_with({0}, {1}, (a, b) -> a <=> b), false) - 1"
    edges = edges.withColumn("previous", F.lag("last").over(order)).withColumn("following", F.lead("first").over(order))
    found = edges.select("range", F.expr(equal.format("previous", "first")), F.expr(equal.format("last", "following")))
    none = lambda shared: NO_NEIGHBOUR if shared is None else shared
    return {number: (none(before), none(after)) for number, before, after in found.collect()}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix tree over all conversations.

    ``turns`` has ``conv_id``, ``turn`` (the order, null first), ``role`` and
    ``text``; ``conversations`` may name further ones, also without turns, by
    ``conv_id``. A node stands for the conversations that begin with the same turns:
    ``conv_id`` (the smallest), ``depth`` (turns), ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` below it, ``saved_tokens``
    (words that need not be read again if shared turns are read once, in its whole
    subtree) and ``ends_sha256``, the hash of the comma-joined ids of conversations
    that end there.

    Null roles and texts count as empty. Turns with the same number stand in a fixed
    order; repeated rows are turns of their own. Rows without ``conv_id`` form one
    conversation, which counts but is never named. Other columns are ignored;
    without conversations there are no nodes. One conversation is held as one row of
    numbers, 24 bytes a turn.
    """
    spark = turns.sparkSession
    as_text = F.concat_ws(",", F.col("turns").cast("array<string>"))
    sequences = materialize(turn_sequences(turns, conversations).withColumn("sequence", F.unhex(F.sha2(as_text, 256))))
    distinct = sequences.groupBy("sequence").agg(F.first("turns").alias("turns"), F.first("tokens").alias("tokens"))
    members = sequences.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    members = members.mapInArrow(_hash_members, "sequence binary, n_convs long, conv_id long, ends_sha256 string")
    ranges = distinct.join(members, "sequence").drop("sequence").repartitionByRange("turns").sortWithinPartitions("turns")
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()))
    edges = _range_edges(ranges)

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch, i) for batch in batches for i in range(batch.num_rows))
        first = next(rows, None)
        if first is None:
            return
        before, after = edges[first[0]["range"][0].as_py()]

        def sequences() -> Iterator[Sequence]:
            for batch, i in chain([first], rows):
                numbers = (np.asarray(batch[name][i].values, np.int64) for name in ("turns", "tokens"))
                yield Sequence(*numbers, *(batch[name][i].as_py() for name in ("n_convs", "conv_id", "ends_sha256")))

        for shard in shards(sequences(), before, after, shard_turns):
            yield pa.RecordBatch.from_pydict(shard_nodes(*shard), _NODE)

    folder = fresh_folder(spark, "prefix_trie")
    schema = from_arrow_schema(_NODE)
    ranges.mapInArrow(nodes_of, schema).write.parquet(folder)
    nodes = spark.read.schema(schema).parquet(folder)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "member_tokens", "own_tokens")]
    same = [F.max(c).alias(c) for c in ("parent_key", "depth", "parent_conv_id", "ends_sha256")]
    border = nodes.filter("key is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *same, *sums)
    complete = nodes.filter("key is null").unionByName(border)
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("border_parent"))
    below_border = complete.filter("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("border_parent"))
    complete = complete.filter("parent_key is null").unionByName(below_border.drop("border_parent"))
    no_ends = hashlib.sha256().hexdigest()
    return complete.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("member_tokens") - F.col("own_tokens")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(no_ends)).alias("ends_sha256"),
    )
