"""The tree of all beginnings that conversations share.

Conversations are sorted by their turns, so those with a common beginning stand
side by side.  From the lengths of the beginnings that neighbours share, a
sparse table of range minima tells for any prefix, by two independent binary
searches, where its conversations start and end.  Long sorted stretches are cut
into runs; figures of prefixes that reach over a cut are sums, added up at last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.digests import joined_digests
from tidemark.llm.storage import Workspace

#: A turn in a path: the MD5 of its role and text, and the bytes of its text.
TURN = np.dtype([("digest", "S16"), ("size", ">i8")])
#: Turns that are looked at together; one longer conversation is a run by itself.
RUN_TURNS = 200_000

NODE_FIELDS = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_bytes long, open boolean")
EMPTY_DIGEST = hashlib.sha256().hexdigest()


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(one), len(other))
    differs = np.frombuffer(one, np.uint8, n) != np.frombuffer(other, np.uint8, n)
    return int(differs.argmax() if differs.any() else n) // TURN.itemsize


class RangeMinimum:
    """Smallest value of any stretch of an array, from minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << (len(self.levels) - 1)):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Minimum from ``start`` to ``stop``, both included."""
        out = np.empty(len(start), dtype=self.levels[0].dtype)
        power = np.frexp((stop - start + 1).astype(float))[1] - 1
        for k in np.unique(power):
            rows, level = power == k, self.levels[k]
            out[rows] = np.minimum(level[start[rows]], level[stop[rows] - (1 << k) + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that share ``depth`` turns with row ``at``; the values are turns shared with the row before."""
        left, right = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            step, level = 1 << k, self.levels[k]
            fits = np.flatnonzero(left >= step)
            fits = fits[level[left[fits] - step + 1] >= depth[fits]]
            left[fits] -= step
            fits = np.flatnonzero(right + step < len(self.levels[0]))
            fits = fits[level[right[fits] + 1] >= depth[fits]]
            right[fits] += step
        return left, right


def run_nodes(paths: list[bytes], convs: np.ndarray, firsts: np.ndarray, before: bytes | None) -> pa.RecordBatch:
    """All prefixes of a run of distinct sorted paths; ``before`` is the path in front of it.

    ``open`` marks prefixes that other runs may have too: their figures are this run's share.
    """
    rows = np.arange(len(paths))
    turns = np.array([len(p) // TURN.itemsize for p in paths])
    neighbours = [before, *paths[:-1]]
    shared = np.array([-1 if b is None else shared_turns(b, p) for b, p in zip(neighbours, paths)])
    continues = np.array([b is not None and shared_turns(b, p) * TURN.itemsize == len(b) for b, p in zip(neighbours, paths)])
    # Text bytes and digest of every prefix of every path; prefix d of row i is entry start[i] + d.
    start = np.r_[0, np.cumsum(turns + 1)]
    size = np.concatenate([np.r_[0, np.cumsum(np.frombuffer(p, TURN)["size"])] for p in paths]).astype(np.int64)
    names = []
    for path in paths:
        state = hashlib.md5()
        names.append(state.digest())
        for at in range(0, len(path), TURN.itemsize):
            state.update(path[at:at + TURN.itemsize])
            names.append(state.digest())
    total = size[start[1:] - 1]

    # A path brings in the prefixes that the one before lacks; the first one also stands for those that run on from before.
    known = int(shared[0]) + 1
    fresh = turns - shared
    at = np.r_[np.zeros(known, dtype=int), np.repeat(rows, fresh)]
    depth = np.r_[np.arange(known), np.concatenate([np.arange(s + 1, t + 1) for s, t in zip(shared, turns)])]
    runs_on = np.arange(len(at)) < known
    common, least_id = RangeMinimum(shared), RangeMinimum(firsts)
    left, right = common.extents(at, depth)
    top_left, top_right = common.extents(at, np.maximum(depth - 1, 0))

    sums = lambda values: np.r_[0, np.cumsum(values)]
    between = lambda values, first: (s := sums(values))[right + 1] - s[first]
    # Rows that add to what a prefix holds besides its own line of turns.
    after = np.where(runs_on, left, left + 1)
    above = size[start[at] + np.maximum(depth - 1, 0)]
    n_convs = between(convs, left)
    brought = total - size[start[:-1] + np.maximum(shared, 0)]
    once = between(brought, after) + np.where(runs_on, 0, total[at] - above)
    saved = between(convs * total, left) - n_convs * above - once
    leaves = right - left + 1 - between(continues, after)
    # A row that shares just d turns with the one before it begins a new child of their prefix d.
    width = len(paths) + 1
    forks = np.sort(shared * width + rows)
    children = np.searchsorted(forks, depth * width + right + 1) - np.searchsorted(forks, depth * width + after)
    children += ~runs_on & (turns[at] > depth)

    last = len(paths) - 1
    spans = lambda first, stop, d: ((first == 0) & (d < known)) | (stop == last)
    above_open = spans(top_left, top_right, depth - 1)
    node = [names[i] for i in start[at] + depth]
    parent = [names[i - 1] if d else None for i, d in zip(start[at] + depth, depth)]
    return pa.RecordBatch.from_arrays(
        [pa.array(node, pa.binary()), pa.array(parent, pa.binary()), pa.array(depth), pa.array(least_id.least(left, right)),
         pa.array(least_id.least(top_left, top_right), mask=above_open | (depth == 0)), pa.array(n_convs), pa.array(children.astype(np.int64)),
         pa.array(leaves), pa.array(saved), pa.array(spans(left, right, depth))],
        ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "open"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of paths sorted by chunk and path; a row without conversations is the last path of the chunk before."""
    chunk = before = None
    held, size = [], 0
    flush = lambda: run_nodes([h[0] for h in held], np.array([h[1] for h in held]), np.array([h[2] for h in held]), before)
    for batch in batches:
        for now, path, convs, first in zip(*(batch[c].to_pylist() for c in ("chunk", "path", "n_convs", "first_id"))):
            if held and (now != chunk or size >= RUN_TURNS):
                yield flush()
                before, held, size = held[-1][0], [], 0
            if now != chunk:
                chunk, before = now, None
            if convs:
                held.append((path, convs, first))
                size += len(path) // TURN.itemsize + 1
            else:
                before = path
    if held:
        yield flush()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and for each conversation (``conv_id``) the ``node`` it ends in.

    A node is a distinct sequence of first turns; two turns are equal if role and
    text are, NULL being the same as empty.  Its columns: ``node`` and ``parent``
    (identifiers), ``depth`` (turns), ``conv_id`` and ``parent_conv_id`` (smallest
    conversation below each), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``: text that is stored once in the tree below the node, its own
    last turn included, instead of once for each conversation.

    Turns are taken by ``turn``, NULL first; several turns with one number are put in a fixed order.
    ``conversations`` (``conv_id``) may name conversations without turns, which end
    in the root.  Rows without ``conv_id`` are left out; without any conversation the tree is empty.
    """
    space = Workspace(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    coded = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", code.alias("code")).alias("t"))
    # One conversation is held whole, with 24 bytes a turn.
    path = F.expr("unhex(array_join(transform(sort_array(collect_list(t)), x -> x.code), ''))")
    paths = coded.groupBy("conv_id").agg(path.alias("path"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = ids.join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.unhex(F.lit(""))))
    paths = space.store(paths, "paths")
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first_id"))
    chunks = space.store(distinct.repartitionByRange("path").withColumn("chunk", F.spark_partition_id()), "chunks")
    lasts = chunks.groupBy("chunk").agg(F.max("path").alias("last"))
    # One row for each chunk.
    before = lasts.select(F.lag("last").over(Window.orderBy("chunk")).alias("path"), F.lit(0).cast("long").alias("n_convs"),
                          F.lit(None).cast("long").alias("first_id"), "chunk").where("path IS NOT NULL")
    found = space.store(chunks.union(before).repartition("chunk").sortWithinPartitions("chunk", "path").mapInArrow(_nodes, NODE_FIELDS), "nodes")
    split = space.store(found.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]), "split")
    parents = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    names = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    whole = found.where("NOT open")
    nodes = (whole.where("parent_conv_id IS NOT NULL").select(*names)
             .union(whole.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parents, "parent", "left").select(*names))
             .union(split.join(parents, "parent", "left").select(*names)))
    return nodes, paths.select("conv_id", F.unhex(F.md5("path")).alias("node"))


def prefix_table(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a SHA-256 of the conversations that end in it.

    ``ends_sha256`` covers their ids in ascending order, joined by commas.
    """
    nodes, ends = prefix_trie(turns, conversations)
    digests = joined_digests(ends, "node", ["conv_id"], F.col("conv_id").cast("string"), ",")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"))
