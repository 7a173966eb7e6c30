"""Exact similarity join of texts on the Jaccard index of their word shingles.

Two sets that are similar enough differ in at most H shingles.  All shingles are
hashed into segments; with more segments than H, one of them must hold the same
subset in both sets.  The subsets are the index.  How many segments there are
depends on the size band of the larger set, so a set is indexed for each band in
which it can have partners.

A nearly empty segment is a costly key, as many sets agree there by chance.  A few
segments are therefore indexed with their one-deletion neighbourhoods, which find
partners that differ in one shingle.  Each counts twice, and a set may leave out
as many costly segments in return.

Candidates are compared exactly.  First each set meets only the first and the
previous one under a key, which joins large groups of near copies by a few links
for each text; then all pairs under a key that are still apart are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import STEP, mix, shingle_set
from tidemark.llm.storage import Workspace

BAND_RATIO = 1.25
COSTLY = 1
COUNTED_CELLS = 256
#: Words of 64 bits in the table that marks ids; it is broadcast, so this bounds its size.
MARK_WORDS = 1 << 20


@lru_cache(maxsize=None)
def band_start(band: int) -> int:
    """Smallest set size of a band."""
    return band + 1 if band < 4 else max(band_start(band - 1) + 1, int(band_start(band - 1) * BAND_RATIO))


def bands_of(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Bands that the larger of two similar sets can lie in when one has ``size`` shingles, with the most differences there."""
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    while band_start(band) * percent <= size * 100:
        yield band, 2 * (band_start(band + 1) - 1) * (100 - percent) // (100 + percent)
        band += 1


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set; any two sets that are similar enough, but not equal, share one."""
    keys = []
    spread = mix(shingles)
    for band, differences in bands_of(len(shingles), percent):
        if not differences:
            continue
        segments = differences + 1
        reserve = -(-segments // 16) if segments >= 8 else 0
        place = ((spread >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
        subset = np.zeros(segments, dtype=np.uint64)
        np.add.at(subset, place, spread)
        count = np.bincount(place, minlength=segments)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        costly = count <= COSTLY
        costly[:reserve] = False
        whole = np.ones(segments, dtype=bool) if costly.sum() > reserve else ~costly
        keys.append(mix(subset[whole] + salt[whole]))
        near = place < reserve
        keys.append(mix(subset[place[near]] - spread[near] + salt[place[near]]))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, dtype=np.uint64)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for each hash cell, set where an odd number of shingles fall; there are at least as many cells as shingles."""
    cells = 1 << max(6, int(len(shingles)).bit_length())
    odd = np.bincount((mix(shingles) % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def cell_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of ``COUNTED_CELLS`` hash cells, one byte each, so at most 255.

    The counts of two sets differ by no more than the shingles that only one of
    them has.  At this fixed size, counts tell large sets apart far better than bits.
    """
    counts = np.bincount((mix(shingles) % np.uint64(COUNTED_CELLS)).astype(np.int64), minlength=COUNTED_CELLS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _fold(bits: bytes, cells: int) -> int:
    """Sketch with ``cells`` cells made from one with as many or more."""
    value, size = int.from_bytes(bits, "little"), 8 * len(bits)
    while size > cells:
        size //= 2
        value = (value >> size) ^ (value & ((1 << size) - 1))
    return value


def may_link(size: int, bits: bytes, other_size: int, other_bits: bytes, percent: int) -> bool:
    """Whether two sets can be similar enough: each shingle that only one of them has changes one bit at most."""
    if size * 100 < other_size * percent or other_size * 100 < size * percent:
        return False
    cells = 8 * min(len(bits), len(other_bits))
    a, b = _fold(bits, cells), _fold(other_bits, cells)
    return (a ^ b).bit_count() * (100 + percent) <= (size + other_size) * (100 - percent)


def _promising(percent: int):
    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 4096):
            columns = (batch[c].to_pylist() for c in ("size_a", "sketch_a", "size_b", "sketch_b"))
            keep = [may_link(*row, percent) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return promising


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text, width) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(map(sketch, sets), pa.binary()), pa.array(map(cell_counts, sets), pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch", "counts"])

    return describe


def _index(width: int, percent: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys = [index_keys(shingle_set(text, width), percent) for text in batch["text"].to_pylist()]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return index


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted rows, each text under a key that others have too, with the first and the previous text there."""
    key = first = last = None
    for batch in batches:
        keys, ids = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
        if not len(keys):
            continue
        fresh = np.r_[key is None or keys[0] != key, keys[1:] != keys[:-1]]
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), -1))
        leader = np.where(start < 0, first if first is not None else 0, ids[np.maximum(start, 0)])
        before = np.r_[last if last is not None else 0, ids[:-1]]
        # The first text of a key is reported with the second, so that single ones cost nothing.
        later = np.flatnonzero(~fresh)
        yield pa.RecordBatch.from_arrays([pa.array(keys[later]), pa.array(ids[later]), pa.array(leader[later]), pa.array(before[later])],
                                         ["key", "doc_id", "first", "previous"])
        key, first, last = keys[-1], leader[-1], ids[-1]


def _apart(percent: int):
    """For rows sorted by key and component: pairs that share a key but not a component and whose counts agree well enough."""
    def pairs(ids: np.ndarray, parts: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        start = 0
        for i in range(1, len(ids)):
            start = i if parts[i] != parts[i - 1] else start
            if start:
                changed = (np.maximum(counts[:start], counts[i]) - np.minimum(counts[:start], counts[i])).sum(axis=1, dtype=np.int64)
                near = ids[:start][changed * (100 + percent) <= (sizes[:start] + sizes[i]) * (100 - percent)]
                if len(near):
                    yield np.minimum(near, ids[i]), np.maximum(near, ids[i])

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in itertools.chain(batches, [None]):
            groups = []
            if batch is None:
                groups, held = [held], []
            elif batch.num_rows:
                keys = batch["key"].to_numpy()
                counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), dtype=np.uint8).reshape(len(keys), -1)
                columns = [*(batch[c].to_numpy() for c in ("doc_id", "component", "n_shingles")), counts]
                edges = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
                for a, b in zip(edges[:-1], edges[1:]):
                    if keys[a] != key:
                        groups.append(held)
                        key, held = keys[a], []
                    held.append([c[a:b] for c in columns])
            found = [pair for group in groups if group for pair in pairs(*map(np.concatenate, zip(*group)))]
            if found:
                one, other = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["a", "b"])

    return apart


def _compare(width: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[str | None, np.ndarray] = (None, np.zeros(0, dtype=np.uint64))
        for batch in _slices(batches):
            linked = []
            for one, other in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                if one != known[0]:
                    known = (one, shingle_set(one, width))
                x, y = known[1], shingle_set(other, width)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return compare


def split_texts(texts: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that may have one of ``ids``, and those that surely have none, told apart where they are scanned.

    Each id sets one of a fixed number of bits.  With very many ids more other
    texts land on the first side, which the joins that follow drop.
    """
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(64 * MARK_WORDS))
    word, bit = F.floor(F.col("cell") / 64), F.expr("shiftleft(1L, int(cell % 64))")
    marks = ids.toDF("id").select(cell("id").alias("cell")).groupBy(word.alias("marked")).agg(F.bit_or(bit).alias("bits"))
    placed = texts.where("doc_id IS NOT NULL").withColumn("cell", cell("doc_id")).withColumn("word", word).withColumn("bit", bit)
    found = (F.col("word") == F.col("marked")) & (F.col("bits").bitwiseAND(F.col("bit")) != 0)
    side = lambda how: placed.join(F.broadcast(marks), found, how).select(*texts.columns)
    return side("left_semi"), side("left_anti")


def _links(space: Workspace, texts: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int, name: str) -> DataFrame:
    """Those of the candidate pairs that are similar enough.  Sketches rule out most others, and only texts in a pair are moved."""
    small = lambda c: sets.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    likely = space.store(pairs.join(small("a"), "a").join(small("b"), "b").select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b")
                         .mapInArrow(_promising(percent), "a long, b long"), f"likely_{name}")
    compared, _ = split_texts(texts, likely.select(F.explode(F.array("a", "b"))))
    side = lambda c: compared.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    joined = likely.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return space.store(joined.mapInArrow(_compare(width, percent), "a long, b long"), name)


def jaccard_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over pairs of similar texts.

    Texts are similar when ``100 * intersection >= percent * union`` of their sets
    of ``width`` words.  Texts with equal sets are one class throughout, however
    many there are.  A text without words is linked with nothing.
    """
    space = Workspace(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sets = space.store(texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, digest binary, sketch binary, counts binary"), "sets")
    classes = space.store(sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class")), "classes")
    firsts = classes.select(F.col("class").alias("doc_id"))
    # Only texts that may be copies have to meet the classes; all others are indexed where they are scanned.
    doubtful, single = split_texts(texts, sets.where("n_shingles > 0").select("doc_id").join(firsts, "doc_id", "left_anti"))
    distinct = single.union(doubtful.join(firsts, "doc_id", "left_semi"))
    keys = distinct.mapInArrow(_index(width, percent), "key long, doc_id long")
    shared = space.store(keys.repartition("key").sortWithinPartitions("key", "doc_id")
                         .mapInArrow(_neighbours, "key long, doc_id long, first long, previous long"), "shared")
    near = (shared.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
            .union(shared.select(F.col("previous").alias("a"), F.col("doc_id").alias("b"))).distinct())
    near = space.store(near, "near")
    links = _links(space, texts, sets, near, width, percent, "links")
    parts = space.store(connected_components(space, links, "stars"), "parts")
    # Both the first text of a key and the later ones, with the component each has so far.
    members = shared.select("key", "doc_id").union(shared.select("key", F.col("first").alias("doc_id")).distinct())
    placed = members.join(parts, members["doc_id"] == parts["node"], "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    described = placed.join(mixed, "key", "left_semi").join(sets.select("doc_id", "n_shingles", "counts"), "doc_id")
    rest = (described.select("key", "component", "doc_id", "n_shingles", "counts").repartition("key").sortWithinPartitions("key", "component", "doc_id")
            .mapInArrow(_apart(percent), "a long, b long").distinct().join(near, ["a", "b"], "left_anti"))
    more = _links(space, texts, sets, rest, width, percent, "more")
    final = connected_components(space, links.union(more), "all")
    joined = (sets.drop("sketch", "counts").join(classes, "digest", "left")
              .join(final.withColumnRenamed("node", "class"), "class", "left"))
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents without their near copies: the smallest id of each group stays, with its columns unchanged."""
    groups = jaccard_groups(documents, width, percent).where("doc_id <> component_id").select("doc_id")
    return documents.join(groups, "doc_id", "left_anti").select(*documents.columns)
