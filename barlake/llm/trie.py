"""A prefix tree of conversations, with totals of every subtree.

Each distinct sequence of first turns is a node, found by a hash of the sequence. Totals go from
the leaves to the root by time-forward processing: nodes are read in reverse level order, and a
node leaves its total for its parent in a priority queue, where it lies until the parent's
turn. The queue moves to disk what does not fit in memory.

The tree is cut into shards, subtrees of bounded size, which are worked on side by side. The nodes
above them are few and follow afterwards, with the totals of the shards' roots already added up.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
TURNS_PER_BLOCK = 1024
IDS_PER_PIECE = 4096
NODE = ["depth", "a", "b"]


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, position, n_turns, role, text``: every turn with its place in its conversation, from 1.

    Null turn numbers come first, equal ones in the order of role and text. A null role or text becomes
    empty. Turns without a conversation are left out. Long conversations are numbered in blocks, by several tasks.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(2**62))))
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    blocks = blocks.select(
        "conv_id", "block", F.sum("n").over(whole).alias("n_turns"),
        (F.sum("n").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.join(blocks, ["conv_id", "block"]).select("conv_id", (F.col("before") + place).alias("position"), "n_turns", "role", "text", "block")


class SpillingQueue:
    """A priority queue of tuples that holds about ``limit`` of them in memory and the rest in sorted runs on disk.

    The runs are files of the task itself, as those of a sort are, and go when the task ends.
    """

    def __init__(self, limit: int = 100_000):
        self.limit = limit
        self.heap: list[tuple] = []  # (item, run it comes from or -1)
        self.runs: list[Iterator[tuple]] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, (item, -1))
        if len(self.heap) > self.limit + len(self.runs):
            self._spill()

    def _spill(self) -> None:
        self.heap.sort()
        half = len(self.heap) // 2
        own = [item for item, run in self.heap[half:] if run < 0]
        self.heap = self.heap[:half] + [entry for entry in self.heap[half:] if entry[1] >= 0]
        file = tempfile.TemporaryFile()
        for at in range(0, len(own), 1000):
            pickle.dump(own[at : at + 1000], file)
        file.seek(0)
        self.runs.append(self._read(file))
        self._next(len(self.runs) - 1)

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _next(self, run: int) -> None:
        item = next(self.runs[run], None)
        if item is not None:
            heapq.heappush(self.heap, (item, run))

    def first(self) -> tuple | None:
        return self.heap[0][0] if self.heap else None

    def pop(self) -> tuple:
        item, run = heapq.heappop(self.heap)
        if run >= 0:
            self._next(run)
        return item


def pass_totals(nodes: DataFrame, shard: list[str], queue_limit: int = 100_000) -> DataFrame:
    """Add the totals of its children to every node, for all that lies in the same shard.

    ``nodes`` has ``depth, a, b``, the parent's ``pa, pb``, ``top`` (whether the parent lies outside the shard) and the totals so far:
    ``n_children``, ``n_leaves`` (those below) and ``saved``. Of each shard, nodes come in reverse level order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queue_limit)
        for batch in batches:
            columns = {c: batch[c].to_pylist() for c in ("depth", "a", "b", "pa", "pb", "top", "n_children", "n_leaves", "saved")}
            totals: tuple[list, list, list] = ([], [], [])
            for depth, a, b, up_a, up_b, top, children, leaves, saved in zip(*columns.values()):
                while (item := queue.first()) and item[:3] == (-depth, a, b):
                    queue.pop()
                    children, leaves, saved = children + 1, leaves + item[3], saved + item[4]
                leaves = leaves if children else 1
                if not top:
                    queue.push((1 - depth, up_a, up_b, leaves, saved))
                for out, value in zip(totals, (children, leaves, saved)):
                    out.append(value)
            for name, values in zip(("n_children", "n_leaves", "saved"), totals):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
            yield batch

    ordered = nodes.repartition(*shard).sortWithinPartitions(*shard, F.desc("depth"), "a", "b")
    return ordered.mapInArrow(run, nodes.schema)


def _ends(paths: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ascending, comma-joined ids of the conversations that end there.

    The ids are joined in pieces of bounded length, which are then hashed one after another.
    """
    last = paths.where("depth = n_turns").groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
    pieces = last.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, state = None, sha256()
        for batch in batches:
            done: list[tuple] = []
            for *node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if node == open_node:
                    state.update(b"," + ids.encode())
                    continue
                if open_node:
                    done.append((*open_node, state.hexdigest()))
                open_node, state = node, sha256(ids.encode())
            yield _batch(done)
        if open_node:
            yield _batch([(*open_node, state.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], [*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def _running_hash(own: list[str], order: Window) -> list[Column]:
    return [F.bit_xor(c).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in own]


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and node on its path: the node, its parent, words of the last turn, turns of the conversation.

    A sequence's hash is the exclusive or of those of its turns, each hashed with its place (120 bits of MD5).
    """
    spark = turns.sparkSession
    digest = F.md5(F.concat_ws(":", "position", F.length("role"), "role", "text").cast("binary"))
    half = [F.conv(F.substring(digest, at, 15), 16, 10).cast("long").alias(name) for at, name in ((1, "ha"), (16, "hb"))]
    path = scratch_path(spark, "hashed-turns")
    turns.select("conv_id", "block", "position", "n_turns", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *half).write.parquet(path)
    hashed = spark.read.schema("conv_id long, block long, position long, n_turns long, words long, ha long, hb long").parquet(path)

    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("ha").alias("ta"), F.bit_xor("hb").alias("tb"))
    so_far = _running_hash(["ta", "tb"], Window.partitionBy("conv_id").orderBy("block"))
    blocks = blocks.select("conv_id", "block", *[run.bitwiseXOR(F.col(own)).alias(name) for run, own, name in zip(so_far, ("ta", "tb"), ("ba", "bb"))])
    within = _running_hash(["ha", "hb"], Window.partitionBy("conv_id", "block").orderBy("position"))
    nodes = hashed.join(blocks, ["conv_id", "block"]).withColumns({"a": within[0].bitwiseXOR(F.col("ba")), "b": within[1].bitwiseXOR(F.col("bb"))})
    nodes = nodes.select(
        "conv_id", F.col("position").alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("ha")).alias("pa"), F.col("b").bitwiseXOR(F.col("hb")).alias("pb"),
        "words", "n_turns",
    )
    lengths = hashed.where("position = 1").select("conv_id", "n_turns")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    every = ids.withColumn("n_turns", F.lit(0).cast("long")).unionByName(lengths).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    zero = F.lit(0).cast("long")
    roots = every.select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "pa", "pb", "words")], "n_turns")
    return nodes.unionByName(roots)


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", shard_nodes: int = 10_000, queue_limit: int = 100_000,
) -> DataFrame:
    """Every distinct sequence of first turns of the conversations, from the empty one that all share.

    Columns: ``conv_id``, the smallest id of the conversations that begin so; ``depth``, turns; ``parent_conv_id``, that of the sequence
    without its last turn, null for the root; ``n_convs``, conversations; ``n_children``; ``n_leaves``, sequences in the subtree that no
    conversation goes on from; ``saved_tokens``, the words of last turns that storing each sequence of the subtree once saves;
    ``ends_sha256``, a digest of the conversations that end here.

    Turns are ordered as ``number_turns`` says. ``conversations`` (``conv_id``) adds conversations that may have no turns; they end at the root.
    Repeated turns count as turns. Without any conversation the result is empty. A shard has at most ``shard_nodes`` nodes, or
    the square root of all turns if that is more, so that neither a shard nor what lies above the shards outgrows a task.
    """
    spark = turns.sparkSession
    none = spark.createDataFrame([], "conv_id long")
    numbered = number_turns(turns, id_col, turn_col, role_col, text_col)
    place = scratch_path(spark, "paths")
    _paths(numbered, none if conversations is None else conversations).write.parquet(place)
    paths = spark.read.schema("conv_id long, depth long, a long, b long, pa long, pb long, words long, n_turns long").parquet(place)
    most = max(shard_nodes, isqrt(paths.count()))

    counted = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("pa").alias("pa"), F.min("pb").alias("pb"),
        F.min("words").alias("words"), F.sum(F.col("n_turns") - F.col("depth") + 1).alias("below"),
    )
    place = scratch_path(spark, "nodes")
    counted.write.parquet(place)
    nodes = spark.read.schema("depth long, a long, b long, conv_id long, n_convs long, pa long, pb long, words long, below long").parquet(place)

    # Nodes with too many below them lie above the shards. On each conversation's path they come first, and the next one is its shard's root.
    upper = nodes.where(F.col("below") > most)
    roots = paths.join(upper.select(*NODE), NODE, "left_anti").groupBy("conv_id").agg(F.min(F.struct(*NODE)).alias("root"))
    zero = F.lit(0).cast("long")
    start = {"saved": (F.col("n_convs") - 1) * F.col("words"), "n_children": zero, "n_leaves": zero}
    lower = nodes.where(F.col("below") <= most).join(roots, "conv_id").withColumns(start)
    lower = lower.withColumns({"shard_a": F.col("root.a"), "shard_b": F.col("root.b"), "top": F.col("depth") == F.col("root.depth")}).drop("root", "below", "words")
    place = scratch_path(spark, "shards")
    pass_totals(lower, ["shard_a", "shard_b"], queue_limit).drop("shard_a", "shard_b").write.parquet(place)
    done = spark.read.schema(lower.drop("shard_a", "shard_b").schema).parquet(place)

    arrived = done.where("top and depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b"))
    arrived = arrived.agg(F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved").alias("s"))
    above = upper.join(arrived, NODE, "left").withColumns(
        {
            "saved": start["saved"] + F.coalesce("s", zero), "n_children": F.coalesce("c", zero), "n_leaves": F.coalesce("l", zero),
            "top": F.col("depth") == 0, "tree": F.lit(0),
        }
    ).drop("c", "l", "s", "below", "words")
    whole = done.unionByName(pass_totals(above, ["tree"], queue_limit).drop("tree"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["depth", "pa", "pb"], "left").join(_ends(paths), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
