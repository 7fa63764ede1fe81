"""A trie of the beginnings that conversations share, to find what caching or training on a shared beginning saves.

Turns are numbered in a dictionary, and conversations are sorted by their
sequences of numbers and dealt into ranges. Each range becomes a ternary search
tree, balanced by inserting medians first, in which a walk without recursion
adds up members, leaves and savings. Only beginnings of a range's first and last
conversation can go on in another range: those nodes are merged by a digest of
their path, less what both sides of a border counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm.columns import WORD
from cardflow.workspace import Workspace

ship_by_value(__name__)

#: Conversations of a range, which one task holds as numbers.
RANGE = 50_000
#: path: the digest of a node that other ranges may hold too. from_path: that of such a node's child. ends: ids of the members that end here.
NODES = ("path binary, from_path binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends string, ends_sha256 string")
ROOT = hashlib.sha256().digest()


class TernaryTree:
    """A trie whose children lie in binary search trees; nodes are numbered as they are made, so parents come first. Node 0 is the root."""

    def __init__(self):
        self.turn, self.parent, self.depth, self.words = [-1], [-1], [0], [0]
        self.low, self.high, self.below = [-1], [-1], [-1]

    def _new(self, turn: int, words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.words, words), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.low, -1), (self.high, -1), (self.below, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> int:
        """The node at the end of a sequence, made if it is new."""
        at = 0
        for turn, n in zip(turns, words):
            side, link, parent = self.below, at, at
            while (at := side[link]) >= 0 and self.turn[at] != turn:
                side, link = (self.low if turn < self.turn[at] else self.high), at
            if at < 0:
                at = side[link] = self._new(turn, n, parent)
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to a node."""
        up = []
        while node >= 0:
            up.append(node)
            node = self.parent[node]
        return up[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 .. n - 1 so that the middle of a range comes before its halves."""
    todo = [(0, n)]
    while todo:
        low, high = todo.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(middle + 1, high), (low, middle)]


def path_digests(turns: list[int]) -> list[bytes]:
    """A digest of every beginning of a sequence, the empty one first."""
    out = [ROOT]
    for turn in turns:
        out.append(hashlib.sha256(out[-1] + turn.to_bytes(8, "little")).digest())
    return out


def range_nodes(turns: list[list[int]], words: list[list[int]], ids: list[int]) -> dict[str, list]:
    """The nodes of one range's conversations, which are sorted by turns and then id."""
    tree = TernaryTree()
    starts = [i for i in range(len(ids)) if not i or turns[i] != turns[i - 1]]
    ends = {tree.insert(turns[starts[k]], words[starts[k]]): (starts[k], [*starts, len(ids)][k + 1]) for k in medians_first(len(starts))}
    size = len(tree.turn)
    members, first, children, leaves, saved = np.zeros(size, np.int64).tolist(), [None] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):  # children before parents
        if node in ends:
            low, high = ends[node]
            members[node] += high - low
            first[node] = ids[low] if first[node] is None else min(first[node], ids[low])
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * tree.words[node]
        if node:
            up = tree.parent[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    shared = {}
    for edge in (0, -1):
        shared |= dict(zip(tree.path(tree.insert(turns[edge], words[edge])), path_digests(turns[edge])))
    listed = [",".join(map(str, ids[slice(*ends[node])])) if node in ends else "" for node in range(size)]
    return {"path": [shared.get(node) for node in range(size)], "from_path": [shared.get(up) for up in tree.parent],
            "conv_id": first, "depth": tree.depth, "parent_conv_id": [first[up] if up >= 0 and up not in shared else None for up in tree.parent],
            "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends": [x if node in shared else None for node, x in enumerate(listed)],
            "ends_sha256": [None if node in shared else hashlib.sha256(x.encode()).hexdigest() for node, x in enumerate(listed)]}


def counted_twice(before: list[int], after: list[int], words: list[int]) -> list[tuple]:
    """(path, children, leaves, words) for the nodes on both sides of a border, where one range's last conversation and the next one's first meet."""
    common = next((i for i, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))
    saved = np.cumsum([0, *words[:common][::-1]])[::-1].tolist()
    ended = int(common == len(before))  # the last conversation ends where the next one begins: its end is one leaf, or none
    return [(path, int(depth < common), ended, saved[max(depth - 1, 0)]) for depth, path in enumerate(path_digests(after[:common]))]


def number_turns(turns: DataFrame, work: Workspace) -> DataFrame:
    """(conv_id, turns, words): every conversation's turns as dictionary numbers, with their texts' word counts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = work.write_parquet(turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("said"), F.regexp_count(text, F.lit(WORD)).alias("words")), "turns")
    numbers = work.write_parquet(said.select("said").distinct().withColumn("number", F.monotonically_increasing_id()), "dictionary")
    in_order = F.sort_array(F.collect_list(F.struct("turn", "said", "number", "words")))
    return said.join(numbers, "said").groupBy("conv_id").agg(in_order.alias("t")).select("conv_id", F.col("t.number").alias("turns"), F.col("t.words").alias("words"))


def merge_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every path's ends, joined by commas, from rows (path, ends) that stand in order; only one row is held."""
    rows = ((p, e) for b in batches for p, e in zip(b.column("path").to_pylist(), b.column("ends").to_pylist()))
    for path, parts in groupby(rows, lambda x: x[0]):
        digest, between = hashlib.sha256(), b""
        for _, ends in parts:
            digest.update(between + ends.encode())
            between = b","
        yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def grow_trees(table: pa.Table) -> pa.Table:
    """The nodes of the range whose conversations the table holds."""
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("turns", "conv_id", "words"))))
    nodes = range_nodes([r[0] for r in rows], [r[2] for r in rows], [r[1] for r in rows])
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.table(nodes, schema=pa.schema([(c, kinds[t]) for c, t in (x.split() for x in NODES.split(", "))]))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in turns (conv_id, turn, role, text), one row for each node.

    A node is a distinct beginning of conversations, from the empty one at depth
    0 on; those that start with it are its members. conv_id is the smallest
    member and parent_conv_id that of the beginning without its last turn.
    n_leaves counts the whole conversations at or below a node that no other goes
    on from. saved_tokens are the words that need no second pass when every turn
    at or below the node is read once. ends_sha256 is a digest of the ids, in
    order and joined by commas, of members that end at the node.

    conversations (conv_id) adds members without turns. Turns go by `turn`, null
    first, then by a digest of what was said, and repeated rows are turns of their own.
    Null roles and texts are empty, rows without a conv_id are left out, and no conversations give no rows.
    A conversation's numbers have to fit in a task, but not its texts.
    """
    spark = turns.sparkSession
    work = Workspace(spark, label="trie")
    numbered = number_turns(turns, work)
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(numbered, "conv_id", "left_anti")
        numbered = numbered.unionByName(silent.select("conv_id", F.array().cast("array<long>").alias("turns"), F.array().cast("array<int>").alias("words")))
    numbered = work.write_parquet(numbered, "numbered")
    parts = max(-(-numbered.count() // RANGE), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranges = work.write_parquet(numbered.repartitionByRange(parts, "turns", "conv_id").withColumn("range", F.spark_partition_id()), "ranges")
    nodes = work.write_parquet(ranges.groupBy("range").applyInArrow(grow_trees, NODES), "nodes")

    edge = F.struct("turns", "conv_id", "words")
    edges = ranges.groupBy("range").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    border_nodes = F.udf(lambda *edge: counted_twice(*edge), "array<struct<path:binary,children:long,leaves:long,words:long>>")
    borders = edges.select("first", F.lag("last").over(Window.orderBy("range")).alias("before")).filter("before is not null")  # a row for each range
    again = borders.select(F.explode(border_nodes("before.turns", "first.turns", "first.words")).alias("x")).select(
        "x.path", (-F.col("x.children")).alias("n_children"), (-F.col("x.leaves")).alias("n_leaves"), F.col("x.words").alias("saved_tokens"))
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    halves = nodes.filter("path is not null").select("path", "from_path", "conv_id", "depth", *sums).unionByName(again, allowMissingColumns=True)
    ends = (nodes.filter("ends != ''").select("path", "ends", F.substring_index("ends", ",", 1).cast("long").alias("from"))
            .repartition("path").sortWithinPartitions("path", "from").mapInArrow(merge_ends, "path binary, ends_sha256 string"))
    merged = halves.groupBy("path").agg(*[F.max(c).alias(c) for c in ("from_path", "depth")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
    merged = work.write_parquet(merged.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "merged")

    inner = nodes.filter("path is null")
    parents = merged.select(F.col("path").alias("from_path"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("from_path is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True).join(parents, "from_path", "left")
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *sums, "ends_sha256"]
    return inner.filter("from_path is null").select(*columns).union(below.select(*columns))
