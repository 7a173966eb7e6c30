"""Long passages that several documents share, found with a sparse suffix array.

Of all suffixes of the texts only those are kept that start where the text itself
selects a position: at the smallest hash among neighbouring word runs.  A passage
selects the same positions wherever it stands, so its copies have a kept suffix in
common.  The suffixes are sorted, and those that begin like a neighbour are
extended to the left and right in steps of whole windows, which are sorted and
compared in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import window_hashes, word_hashes
from tidemark.llm.storage import Workspace

MIN_WORDS = 50
#: Words of a run whose hash selects a position, and words by which suffixes are first compared.
SELECTING = 8
COMPARED = 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")
POSITIONS_AT_ONCE = 50_000


def selected_positions(words: np.ndarray, min_words: int) -> np.ndarray:
    """Start of the smallest run in every window, so that each passage of ``min_words`` has one at least ``COMPARED`` words before its end."""
    runs, width, found = window_hashes(words, SELECTING), min_words - COMPARED + 1, []
    for at in range(0, len(runs) - width + 1, POSITIONS_AT_ONCE):
        part = runs[at:at + POSITIONS_AT_ONCE + width - 1]
        windows = np.lib.stride_tricks.sliding_window_view(part, width)
        found.append(np.unique(windows.argmin(axis=1) + np.arange(len(windows))) + at)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _hashed_rows(ids: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, places = (np.concatenate(c) for c in zip(*found))
    owners = np.repeat(ids.to_numpy(), [len(k) for k, _ in found])
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners), pa.array(places.astype(np.int32))], ["key", "doc_id", "place"])


def _suffixes(min_words: int):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = []
            for text in batch["text"].to_pylist():
                words = word_hashes(text, lower=False)
                places = selected_positions(words, min_words)
                begins = window_hashes(words, COMPARED)
                places = places[places < len(begins)]
                found.append((begins[places], places))
            yield _hashed_rows(batch["doc_id"], found)

    return suffixes


def _windows(min_words: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All windows of ``min_words`` that contain the start of a suffix with a neighbour."""
        for batch in _slices(batches):
            found = []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                whole = window_hashes(word_hashes(text, lower=False), min_words)
                near = np.zeros(len(whole) + 1, dtype=np.int64)
                places = np.array(places)
                np.add.at(near, np.clip(places - (min_words - COMPARED), 0, len(whole)), 1)
                np.add.at(near, np.clip(places + 1, 0, len(whole)), -1)
                starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                found.append((whole[starts], starts))
            yield _hashed_rows(batch["doc_id"], found)

    return windows


def _with_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and document, those whose key a neighbour has too, with the first document under the key."""
    held = None
    leader = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[c].to_numpy() for c in ("key", "doc_id", "place")]
        if held is not None:
            columns = [np.r_[h, c] for h, c in zip(held, columns)]
        keys, ids, places = columns
        same = keys[1:] == keys[:-1]
        # The row held back from the last batch knows whether the one before it had its key.
        after_held = np.r_[held is not None and held[3], same]
        start = np.maximum.accumulate(np.where(after_held, -1, np.arange(len(keys))))
        first = np.where(start < 0, leader, ids[np.maximum(start, 0)])
        shown = np.flatnonzero(after_held[:-1] | same)
        yield pa.RecordBatch.from_arrays([pa.array(a[shown]) for a in (keys, ids, places, first)], ["key", "doc_id", "place", "first_doc"])
        held, leader = (keys[-1:], ids[-1:], places[-1:], bool(after_held[-1])), first[-1]
    if held is not None and held[3]:
        yield pa.RecordBatch.from_arrays([*map(pa.array, held[:3]), pa.array([leader])], ["key", "doc_id", "place", "first_doc"])


def _sorted_neighbours(rows: DataFrame) -> DataFrame:
    return (rows.repartition("key").sortWithinPartitions("key", "doc_id", "place")
            .mapInArrow(_with_neighbour, "key long, doc_id long, place int, first_doc long"))


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Spans of at least ``min_words`` words that a document shares with another one.

    One row per span: ``doc_id``, ``first_word``, ``n_words``, ``first_doc`` (the
    smallest id that has a part of it) and ``is_copy``, which is false in the
    document that keeps the passage.  Spans are as long as the match.  Words are
    compared as they are written; white space between them does not count.
    Repeats within one document are not reported.
    """
    space = Workspace(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    schema = "key long, doc_id long, place int"
    suffixes = _sorted_neighbours(texts.mapInArrow(_suffixes(min_words), schema))
    # A document has no more selected positions than words.
    places = space.store(suffixes.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "places")
    windows = space.store(_sorted_neighbours(texts.join(places, "doc_id").mapInArrow(_windows(min_words), schema)), "windows")
    copies = windows.where("doc_id <> first_doc").select("key", "doc_id", "place", "first_doc", F.lit(True).alias("is_copy"))
    kept = windows.where("doc_id = first_doc").join(copies.select("key").distinct(), "key", "left_semi").withColumn("is_copy", F.lit(False))
    shared = copies.union(kept.select(copies.columns))
    order = Window.partitionBy("doc_id", "is_copy").orderBy("place")
    opened = shared.withColumn("_new", F.coalesce(F.col("place") - F.lag("place").over(order) > min_words, F.lit(True)).cast("int"))
    spans = opened.withColumn("_span", F.sum("_new").over(order)).groupBy("doc_id", "is_copy", "_span").agg(
        F.min("place").cast("long").alias("first_word"), (F.max("place") - F.min("place") + min_words).cast("long").alias("n_words"),
        F.min("first_doc").alias("first_doc"))
    return spans.select("doc_id", "first_word", "n_words", "first_doc", "is_copy")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (first word, number) and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    parts, at = [], 0
    for first, count in sorted(spans):
        parts.append(text[at:max(at, starts[first])])
        at = max(at, starts[min(first + count, len(starts) - 1)])
    return "".join([*parts, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        texts = [cut_words(text, [(s["first_word"], s["n_words"]) for s in spans]) if spans else text
                 for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "new_text"])


def drop_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents in which each shared passage stands only where it came first; ``n_chars`` follows the new text.

    A document that held nothing else stays with an empty text.
    """
    space = Workspace(documents.sparkSession)
    spans = (repeated_passages(documents, min_words).where("is_copy").groupBy("doc_id")
             .agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans")))
    cut = space.store(documents.select("doc_id", "text").join(spans, "doc_id").mapInArrow(_cut, "doc_id long, new_text string"), "cut")
    # The documents may have a column of any name.
    new = F.col("_cut.new_text")
    changed = {"text": F.coalesce(new, F.col("_all.text")),
               "n_chars": F.when(new.isNull(), F.col("_all.n_chars")).otherwise(F.length(new)).cast("long")}
    joined = documents.alias("_all").join(cut.alias("_cut"), F.col("_all.doc_id") == F.col("_cut.doc_id"), "left")
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(f"_all.`{c}`") for c in documents.columns])
