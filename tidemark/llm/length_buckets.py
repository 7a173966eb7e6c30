"""Packing of texts into training batches with as little padding as possible.

Texts are cut into sequences of at most ``max_length`` tokens.  The histogram of
all sequence lengths, which has at most ``max_length`` entries, decides the
bucket lengths by dynamic programming; each bucket is then filled with batches
of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.piece_encoding import count_tokens
from tidemark.llm.storage import Workspace, number_rows


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths that minimise padding when each sequence is padded to the next of them.

    ``lengths`` are distinct and ascending.  ``cost[j]`` is the least padded size
    of the first ``j`` lengths with the buckets used so far; one more bucket that
    ends at length ``j`` starts after the best ``i < j``.
    """
    if not len(lengths):
        return []
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    cost = np.full(len(total), np.inf)
    cost[0] = 0
    starts = []
    for _ in range(min(buckets, len(lengths))):
        best, start = np.full(len(total), np.inf), np.zeros(len(total), dtype=int)
        best[0] = 0
        for j in range(1, len(total)):
            padded = cost[:j] + (total[j] - total[:j]) * lengths[j - 1]
            start[j] = np.argmin(padded)
            best[j] = padded[start[j]]
        cost = best
        starts.append(start)
    ends, j = [], len(lengths)
    for start in reversed(starts):
        if j:
            ends.append(int(lengths[j - 1]))
            j = start[j]
    return ends[::-1]


def sequences(documents: DataFrame, max_length: int, model_file: str | None = None) -> DataFrame:
    """Spans of at most ``max_length`` tokens that cover each text: ``doc_id``, ``first_token``, ``n_tokens``.

    A NULL or empty text has no span.
    """
    counted = count_tokens(documents, model_file).withColumnRenamed("n_tokens", "_all").where("_all > 0")
    return (counted.select("doc_id", "_all", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_all") - 1, F.lit(max_length).cast("long"))).alias("first_token"))
            .select("doc_id", "first_token", F.least(F.col("_all") - F.col("first_token"), F.lit(max_length)).cast("long").alias("n_tokens")))


def pack_documents(documents: DataFrame, max_length: int = 2048, buckets: int = 16, token_budget: int = 65536,
                   model_file: str | None = None) -> DataFrame:
    """One row per sequence: its span, its bucket's padded length, its batch and its row in the batch.

    A batch has ``token_budget // padded_length`` rows, at least one.  Only the
    last batch of a bucket may have fewer.  An empty table gives no rows.  Tokens are
    those of the SentencePiece model that ``count_tokens`` takes.
    """
    space = Workspace(documents.sparkSession)
    spans = space.store(sequences(documents, max_length, model_file), "spans")
    histogram = spans.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    ends = best_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    padded = F.array_min(F.filter(F.array(*map(F.lit, ends or [max_length])), lambda end: end >= F.col("n_tokens")))
    placed = number_rows(spans.withColumn("padded_length", padded.cast("long")), ["padded_length"],
                         ["doc_id", "first_token", "n_tokens"], "_place")
    rows = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1))
    return placed.select("doc_id", "first_token", "n_tokens", "padded_length", F.floor(F.col("_place") / rows).alias("batch"),
                         (F.col("_place") % rows).cast("int").alias("batch_row"))
