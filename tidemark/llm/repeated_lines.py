"""Drops lines that other documents have too, moving only lines that probably repeat.

Two Bloom filters are built over the lines of all documents: one of lines seen
once, one of lines seen again.  Only lines in the second one can stand in two
documents.  Their digests alone are shuffled, which confirms the repeats exactly
and finds the document that keeps each line.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix
from tidemark.llm.storage import Workspace

#: Shorter lines, in code points, may repeat: brackets, bullets, "Thanks".
MIN_CHARS = 10
#: White space that does not count at the ends of a line.
BLANKS = " \t\n\v\f\r"
#: Bits of each filter (128 MB).  With far more lines than this, more lines are taken for
#: repeats and shuffled before the exact step clears them; the result does not change.
FILTER_BITS = 2**30
#: The filters are built in pieces of this many bits, each by itself.
PIECE_BITS = 2**20
#: Lines that one task adds to the filters at a time.
LINES_AT_ONCE = 2_000_000
#: Tasks that share the documents of one very common line.
SALTS = 32


def line_key(line: str, min_chars: int) -> bytes | None:
    """What two lines must share to be equal: blank ends and the case of A-Z do not count; None for short lines."""
    bare = line.strip(BLANKS)
    return bare.encode().lower() if len(bare) >= min_chars else None


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    return {key for line in (text or "").split("\n") if (key := line_key(line, min_chars)) is not None}


def _places(hashes: np.ndarray) -> np.ndarray:
    """The two bits of each line in a filter, one row a line."""
    return np.stack([hashes, mix(hashes)], axis=1) % np.uint64(FILTER_BITS)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))


def _pieces(hashes: np.ndarray) -> pa.RecordBatch:
    """Bits that the lines of one chunk set, by piece: those of all its lines, and those of lines it has twice."""
    values, counts = np.unique(hashes, return_counts=True)
    once, twice = (np.unique(_places(v)) for v in (values, values[counts > 1]))
    pieces = np.unique(once // PIECE_BITS)
    edges = np.r_[pieces, FILTER_BITS // PIECE_BITS] * np.uint64(PIECE_BITS)
    cut = lambda bits: [(part % PIECE_BITS).astype(np.uint32).tobytes()
                        for part in np.split(bits, np.searchsorted(bits, edges))[1:-1]]
    return pa.RecordBatch.from_arrays([pa.array(pieces.astype(np.int32)), pa.array(cut(once), pa.binary()), pa.array(cut(twice), pa.binary())],
                                      ["piece", "once", "twice"])


def _collect(min_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(_hashes(list(_keys(text.as_py(), min_chars))))
                size += len(held[-1])
                if size >= LINES_AT_ONCE:
                    yield _pieces(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield _pieces(np.concatenate(held))
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter, piece by piece, from rows sorted by piece: a bit set by two chunks has been seen again."""
    now, once, twice = None, np.zeros(PIECE_BITS, dtype=bool), np.zeros(PIECE_BITS, dtype=bool)
    done = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([zlib.compress(np.packbits(twice).tobytes(), 1)], pa.binary())],
                                              ["piece", "bits"])
    for batch in batches:
        for piece, first, again in zip(*(batch[c].to_pylist() for c in ("piece", "once", "twice"))):
            if piece != now:
                if now is not None and twice.any():
                    yield done()
                now = piece
                once[:], twice[:] = False, False
            bits = np.frombuffer(first, dtype=np.uint32)
            twice[bits[once[bits]]] = True
            twice[np.frombuffer(again, dtype=np.uint32)] = True
            once[bits] = True
    if now is not None and twice.any():
        yield done()


def _suspects(pieces, min_chars: int) -> Callable:
    """Digests of lines that the filter of lines seen again holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for piece, bits in pieces.value:
            start = piece * PIECE_BITS // 8
            again[start:start + PIECE_BITS // 8] = np.frombuffer(zlib.decompress(bits), dtype=np.uint8)
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                keys = list(_keys(text.as_py(), min_chars))
                places = _places(_hashes(keys))
                hit = (again[places // 8] >> (7 - places % 8).astype(np.uint8)) & 1
                found = np.flatnonzero(hit.all(axis=1))
                ids += [doc_id] * len(found)
                lines += [_digest(keys[i]) for i in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["doc_id", "line"])
    return run


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _cut(min_chars: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, dropped = [], [], []
            for text, drops in zip(batch["text"], batch["drops"].to_pylist()):
                lines, gone = (text.as_py() or "").split("\n"), set(drops or ())
                kept = [line for line in lines if (key := line_key(line, min_chars)) is None or _digest(key) not in gone] if gone else lines
                texts.append("\n".join(kept))
                sizes.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                                             ["doc_id", "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, the ``text`` without lines that a smaller ``doc_id`` has, ``n_lines`` before and ``n_dropped``.

    Lines are compared without blank ends and without the case of A-Z.  Lines of
    fewer than ``min_chars`` code points always stay, and so do all lines of the
    smallest ``doc_id`` that has them, repeats included.  A NULL or empty text is
    one empty line.  Rows with the same ``doc_id`` count as one document; a row
    without one keeps its text and does not count.  Other columns are not read.
    """
    spark = documents.sparkSession
    space = Workspace(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id IS NOT NULL")
    seen = named.select("text").mapInArrow(_collect(min_chars), "piece int, once binary, twice binary")
    again = (seen.repartition("piece").sortWithinPartitions("piece").mapInArrow(_merge, "piece int, bits binary"))
    # At most FILTER_BITS in all, however large the corpus.
    pieces = spark.sparkContext.broadcast([(r["piece"], r["bits"]) for r in again.collect()])
    suspects = space.store(named.mapInArrow(_suspects(pieces, min_chars), "doc_id long, line binary"), "suspects")
    repeated = suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # A line may stand in a third of all documents: its rows are dealt over several tasks.
    salted = repeated.select("line", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    drops = (suspects.withColumn("salt", F.pmod("doc_id", F.lit(SALTS)).cast("int")).join(salted, ["line", "salt"])
             .where("doc_id > first").groupBy("doc_id").agg(F.collect_set("line").alias("drops")))
    return (texts.join(space.store(drops, "drops"), "doc_id", "left")
            .mapInArrow(_cut(min_chars), "doc_id long, text string, n_lines long, n_dropped long"))
