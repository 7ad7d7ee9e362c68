"""Trie of the turn sequences that conversations begin with, and totals over its subtrees.

Totals go from the leaves to the root by time-forward processing: nodes are sorted in reverse level
order, each sends its totals to its parent through a priority queue that spills to disk, and finds
there what its own children have sent.  Subtrees of bounded size are dealt to shards, which work
side by side; what their topmost nodes send is summed by parent, and the nodes above them follow in
a last pass over these alone.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import prepare_workers, written
from litmine.llm.turns import joined_digests, numbered_turns

_STRETCH = 1_000
_NODE = ["depth", "key_a", "key_b"]
_TOTALS = ["n_children", "n_leaves", "saved"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``held`` of them in memory and the rest in sorted runs on disk.

    What is pushed must not come before what was popped already.
    """

    def __init__(self, held: int = 200_000) -> None:
        self._most, self._heap, self._runs = held, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._most:
            run = self._read(sorted(self._heap))
            self._heap = []
            heapq.heappush(self._runs, (next(run), id(run), run))

    @staticmethod
    def _read(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for item in items:
            pickle.dump(item, file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(n):
                    yield pickle.load(file)

        n = len(items)
        return read()

    def first(self) -> tuple | None:
        return min((q[0] if q is self._heap else q[0][0] for q in (self._heap, self._runs) if q), default=None)

    def pop(self) -> tuple:
        if self._heap and (not self._runs or self._heap[0] <= self._runs[0][0]):
            return heapq.heappop(self._heap)
        item, number, run = self._runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self._runs)
        else:
            heapq.heapreplace(self._runs, (following, number, run))
        return item


def subtree_totals(nodes: Iterator[tuple], queue: SpillingQueue) -> Iterator[tuple]:
    """Totals of nodes in reverse level order, then what is left for parents that are not among them.

    A node is ``(-depth, key_a, key_b, parent_a, parent_b, own, children, leaves, saved)``: the last three are what
    children outside this run have sent.  Yields ``(-depth, key_a, key_b, children, leaves, saved)`` and whether it
    is a node's result.
    """
    for level, a, b, parent_a, parent_b, own, children, leaves, saved in nodes:
        while (message := queue.first()) is not None and message[:3] <= (level, a, b):
            if message[:3] < (level, a, b):
                yield queue.pop(), False
                continue
            _, _, _, more, under, more_saved = queue.pop()
            children, leaves, saved = children + more, leaves + under, saved + more_saved
        leaves, saved = leaves or 1, saved + own
        yield (level, a, b, children, leaves, saved), True
        if level:
            queue.push((level + 1, parent_a, parent_b, 1, leaves, saved))
    while queue.first() is not None:
        yield queue.pop(), False


def _pass_up(nodes: DataFrame) -> DataFrame:
    """``subtree_totals`` of each task's nodes (sorted by level, key_a, key_b): ``level, key_a, key_b``, totals, ``done``."""
    prepare_workers(nodes.sparkSession)
    names = ["level", "key_a", "key_b", *_TOTALS]
    schema = T.StructType([*(T.StructField(n, T.LongType()) for n in names), T.StructField("done", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []

        def batch() -> pa.RecordBatch:
            columns = [*zip(*(f[0] for f in found)), [f[1] for f in found]]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1])],
                                              names=schema.names)

        for item in subtree_totals(rows, SpillingQueue()):
            found.append(item)
            if len(found) == 10_000:
                yield batch()
                found = []
        if found:
            yield batch()

    columns = ["level", "key_a", "key_b", "parent_a", "parent_b", "own", *_TOTALS]
    return nodes.select(columns).mapInArrow(run, schema)


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, key_a, key_b, parent_a, parent_b, n_bytes, n_turns``: each conversation's beginnings.

    A beginning's two keys join the hashes of its numbered turns by exclusive or.  Long conversations are summed up in
    stretches, each from what all earlier ones come to.
    """
    whole = ("position", "role", "text")
    turns = turns.select("conv_id", "position", "n_turns", F.floor((F.col("position") - 1) / _STRETCH).alias("stretch"),
                         F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64(F.lit(0), *whole).alias("a"), F.xxhash64(F.lit(1), *whole).alias("b"))
    turns = written(turns, "trie")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (turns.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"]))
    within = Window.partitionBy("conv_id", "stretch").orderBy("position")
    keyed = turns.join(before, ["conv_id", "stretch"])
    for c in "ab":
        keyed = keyed.withColumn(f"key_{c}", F.bit_xor(c).over(within).bitwiseXOR(F.col(f"before_{c}")))
    return keyed.select("conv_id", F.col("position").alias("depth"), "key_a", "key_b",
                        *[F.col(f"key_{c}").bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in "ab"], "n_bytes", "n_turns")


def prefix_trie(turns: DataFrame, conversations: DataFrame, shard_rows: int = 200_000) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)`` and where each of ``conversations(conv_id)`` ends in it.

    A node stands for the conversations, its members, that begin with the same ``depth`` turns (role and text).  Returns
    its ``depth`` and keys ``key_a, key_b``, ``conv_id`` (smallest member), ``parent_conv_id`` (the parent's; null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its subtree, itself included) and ``saved``: over
    its subtree, the bytes of text that members share with an earlier one.  The second table has each conversation's
    ``conv_id`` and the keys of its last node.

    A subtree whose members have over ``shard_rows`` turns from its top on has that top handled in the last pass.  Null
    roles and texts count as empty; conversations without turns are members of the root alone.  Without conversations
    there are no nodes.
    """
    conversations = conversations.select("conv_id").where("conv_id is not null").distinct()
    turns = turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    numbered = numbered_turns(turns.join(conversations, "conv_id", "left_semi"))
    prefixes = written(_prefixes(numbered), "trie")

    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    no_key = [F.lit(0).cast("long").alias(c) for c in (*_NODE, "parent_a", "parent_b", "own")]
    below = (prefixes.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                          F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
                                          F.first("n_bytes").alias("n_bytes"),
                                          F.sum(F.col("n_turns") - F.col("depth") + 1).alias("rows"))
             .withColumn("own", (F.col("n_convs") - 1) * F.col("n_bytes")).drop("n_bytes"))
    top = root.select(*no_key, "conv_id", "n_convs", F.lit(None).cast("long").alias("rows"))
    nodes = written(below.unionByName(top), "trie")

    # The subtree of a node that is small enough, but whose parent is not, belongs to one shard.
    is_large = F.col("rows").isNull() | (F.col("rows") > shard_rows)
    large = nodes.where(is_large).select(*_NODE)
    depths = (prefixes.select("conv_id", *_NODE).join(large, _NODE, "left_semi")
              .groupBy("conv_id").agg(F.max("depth").alias("large")))
    tops = (prefixes.select("conv_id", *_NODE).join(depths, "conv_id", "left")
            .where(F.col("depth") == F.coalesce("large", F.lit(0)) + 1)
            .select("conv_id", F.col("key_a").alias("shard_a"), F.col("key_b").alias("shard_b")))
    level = (-F.col("depth")).alias("level")
    nothing = [F.lit(0).cast("long").alias(c) for c in _TOTALS]
    columns = [level, "key_a", "key_b", "parent_a", "parent_b", "own"]
    order = ["level", "key_a", "key_b"]
    small = nodes.where(~is_large).join(tops, "conv_id").select(*columns, *nothing, "shard_a", "shard_b")
    passed = written(_pass_up(small.repartition("shard_a", "shard_b").sortWithinPartitions(*order)), "trie")
    sent = passed.where("not done").groupBy(*order).agg(*[F.sum(c).alias(c) for c in _TOTALS])
    upper = nodes.where(is_large).select(*columns).join(sent, order, "left").fillna(0, _TOTALS)
    last = _pass_up(upper.repartition(1).sortWithinPartitions(*order))

    totals = passed.where("done").union(last.where("done")).withColumn("depth", -F.col("level"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"),
                           F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = (nodes.join(totals, _NODE).join(parents, ["depth", "parent_a", "parent_b"], "left")
             .select(*_NODE, "conv_id", "parent_conv_id", "n_convs", *_TOTALS))
    ends = conversations.join(prefixes.where("depth = n_turns").select("conv_id", *_NODE), "conv_id", "left")
    return found, ends.fillna(0, _NODE)


def ending_digests(ends: DataFrame) -> DataFrame:
    """Keys of each node at which conversations end, and the SHA-256 of their ids, ascending and joined by commas."""
    return joined_digests(ends.withColumn("id", F.col("conv_id").cast("string")), _NODE, ["conv_id"], "id", ",")
