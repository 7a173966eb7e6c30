"""Exact top-k search by inner product with MaxScore pruning, over blocks of vectors.

A vector's components are its terms.  In each block a query's terms are ordered
by the most they can add to a score.  The essential ones, without which no row
can reach the current k-th best score, are added up for every row; the others are
looked up only for rows that can still get among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
TERMS_AT_ONCE = 8


def quantize(vector: Column) -> Column:
    """Each component x as floor(256 * x); NULL when the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def best_in_block(query: np.ndarray, terms: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that may be among the ``top`` best for a query, with their scores.

    ``terms`` holds one row for each component.  ``low`` and ``high`` are the
    ends of its values in the block, ``own`` marks rows that must not be found.
    """
    most = np.maximum(query * low, query * high)
    order = np.argsort(-most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    rows = np.flatnonzero(~own)
    if len(rows) <= top:
        return rows, query @ terms[:, rows]
    first = rows[:max(top, 64)]
    bar = np.partition(query @ terms[:, first], -top)[-top]
    essential = max(1, int(np.argmax(rest < bar)) if (rest < bar).any() else len(order))
    score = (query[order[:essential]] @ terms[order[:essential]])[rows]
    at = essential
    while True:
        alive = score + rest[at] >= bar
        rows, score = rows[alive], score[alive]
        if at == len(order):
            return rows, score
        more = order[at:at + TERMS_AT_ONCE]
        score = score + query[more] @ terms[np.ix_(more, rows)]
        at += len(more)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; components that a shorter vector lacks count as 0."""
    vectors = table["vector"].combine_chunks()
    ends = np.cumsum(np.r_[0, vectors.value_lengths().to_numpy(zero_copy_only=False)])
    values, out = vectors.flatten().to_numpy(), np.zeros((len(vectors), width), dtype=np.int64)
    for i in range(len(out)):
        out[i, :ends[i + 1] - ends[i]] = values[ends[i]:ends[i + 1]]
    return out


def _search_block(top: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and rows.num_rows:
            width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (queries, rows))
            terms, ids = np.ascontiguousarray(_matrix(rows, width).T), rows["vec_id"].to_numpy()
            low, high = terms.min(axis=1), terms.max(axis=1)
            for query_id, query in zip(queries["query_id"].to_numpy(), _matrix(queries, width)):
                at, score = best_in_block(query, terms, ids == query_id, low, high, top)
                best = np.lexsort((ids[at], -score))[:top]
                found.append((np.full(len(best), query_id), ids[at][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (c.astype(np.int64) for c in columns))))

    return search


def search_top(vectors: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """For each query the ``top`` rows of ``vectors`` with the highest inner product, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers or NULL;
    rows without a vector take no part.  A query never finds rows with its own id.
    Each block of queries meets each block of rows in a task of its own, and only
    ``top`` rows a query leave it.
    """
    vectors, queries = vectors.where("vector IS NOT NULL"), queries.where("vector IS NOT NULL")
    shards = max(1, -(-vectors.count() // BLOCK_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    each = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .select("*", each(shards).alias("shard")))
    held = (vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"))
            .select("*", each(blocks).alias("block")))
    found = (asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard"))
             .applyInArrow(_search_block(top), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= top)


def nearest_embeddings(embeddings: DataFrame, every: int = 50, top: int = 5) -> DataFrame:
    """The ``top`` nearest rows of every embedding whose id is divisible by ``every``."""
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return search_top(vectors, vectors.where(F.col("vec_id") % every == 0), top)
