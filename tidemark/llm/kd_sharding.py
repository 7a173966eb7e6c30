"""Shards of near-equal bytes from a k-d tree over metadata columns.

A node of the tree is split at the weighted median of its widest metadata
column, so a shard holds rows that resemble each other (one source, similar
lengths) while all shards weigh the same.  Medians come from histograms that
Spark sums where the rows lie; rows are never sorted or moved to find one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.llm.storage import Workspace, number_rows, text_bytes

CELLS = 4096


def _cell(df: DataFrame, column: str, low: float | None, high: float | None) -> Column:
    """Place of a value among ``CELLS`` equal steps of its column; strings are placed by hash, NULL first."""
    if not isinstance(df.schema[column].dataType, NumericType):
        place = F.pmod(F.xxhash64(column), F.lit(CELLS))
    elif low is None or high is None or high <= low:
        place = F.lit(0)
    else:
        place = F.floor((F.col(column).cast("double") - low) / (high - low) * (CELLS - 1))
    return F.when(F.col(column).isNull(), 0).otherwise(F.least(F.greatest(place, F.lit(0)), F.lit(CELLS - 1))).cast("long")


def _with_cells(rows: DataFrame, dimensions: list[str], identity: list[str]) -> DataFrame:
    numeric = [c for c in dimensions if isinstance(rows.schema[c].dataType, NumericType)]
    ends = {}
    if numeric:
        finite = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")) for c in numeric}
        found = rows.agg(*(f(finite[c]).alias(f"{n}_{i}") for i, c in enumerate(numeric)
                           for n, f in (("low", F.min), ("high", F.max)))).first()
        ends = {c: (found[f"low_{i}"], found[f"high_{i}"]) for i, c in enumerate(numeric)}
    cells = [_cell(rows, c, *ends.get(c, (None, None))).alias(f"_cell{i}") for i, c in enumerate(dimensions)]
    return rows.select("*", *cells, F.pmod(F.xxhash64(*identity), F.lit(CELLS)).alias("_tie"))


def _find_cuts(space: Workspace, rows: DataFrame, width: int, level: int) -> DataFrame:
    """One row per tree node that is still to split: its column and the first key of its right half.

    A key is the cell in the widest column followed by a hash cell that breaks
    ties, so even a column with one value splits evenly.
    """
    spans = [F.max(f"_cell{i}") - F.min(f"_cell{i}") for i in range(width)]
    nodes = (rows.where("_leaves > 1").groupBy("shard", "_leaves")
             .agg(F.sum("size").alias("_bytes"), F.array(*spans).alias("_spans"))
             .select("shard", (F.col("_bytes") * F.floor(F.col("_leaves") / 2) / F.col("_leaves")).alias("_goal"),
                     (F.array_position("_spans", F.array_max("_spans")) - 1).cast("int").alias("_widest")))
    nodes = space.store(nodes, f"nodes{level}")
    running = Window.partitionBy("shard").orderBy("_bin")
    found = nodes.select("*", F.lit(0.0).alias("_before"), F.lit(0).cast("long").alias("_cell"))
    for digit in ("cell", "tie"):
        here = rows.where("_leaves > 1").join(found, "shard").withColumn("_own", _widest_cell(width))
        here = here if digit == "cell" else here.where("_own = _cell")
        bins = (here.groupBy("shard", "_goal", "_widest", "_before", "_cell",
                             F.col("_own" if digit == "cell" else "_tie").alias("_bin"))
                .agg(F.sum("size").cast("double").alias("_bytes"))
                .withColumn("_upto", F.col("_before") + F.sum("_bytes").over(running))
                .where("_upto >= _goal"))
        # The first bin whose running total reaches the goal holds the median.
        first = bins.groupBy("shard", "_goal", "_widest").agg(F.min_by(F.struct("_bin", "_bytes", "_upto", "_cell"), "_bin").alias("f"))
        before = (F.col("f._upto") - F.col("f._bytes")).alias("_before")
        if digit == "cell":
            found = space.store(first.select("shard", "_goal", "_widest", before, F.col("f._bin").alias("_cell")), f"cells{level}")
    nearer = F.col("f._upto") - F.col("_goal") <= F.col("_goal") - (F.col("f._upto") - F.col("f._bytes"))
    cut = F.col("f._cell") * CELLS + F.col("f._bin") + F.when(nearer, 1).otherwise(0)
    return space.store(first.select("shard", "_widest", cut.alias("_cut")), f"cuts{level}")


def _widest_cell(width: int) -> Column:
    return F.get(F.array(*(F.col(f"_cell{i}") for i in range(width))), F.col("_widest"))


def kd_shards(rows: DataFrame, dimensions: list[str], identity: list[str], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to ``rows``, which have a ``size`` column.

    Nodes split until a leaf reaches ``target_bytes``, or until there are
    ``shards`` leaves, which sets the target to the total over ``shards``.  Each
    leaf is within a few thousandths of the target, or within one row where
    single rows weigh more.  ``identity`` names the columns that tell rows apart;
    rows that agree in all of them stay in one shard.  NULL metadata counts as
    the lowest value.  An empty table gives an empty result.
    """
    space = Workspace(rows.sparkSession)
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    width = len(dimensions)
    tree = space.store(_with_cells(rows, dimensions, identity), "rows")
    tree = tree.select("*", F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("_leaves"))
    for level in range((shards - 1).bit_length()):
        cuts = _find_cuts(space, tree, width, level)
        right = F.coalesce(_widest_cell(width) * CELLS + F.col("_tie") >= F.col("_cut"), F.lit(False))
        half = F.floor(F.col("_leaves") / 2)
        tree = (tree.join(cuts, "shard", "left").withColumn("_right", right & (F.col("_leaves") > 1))
                .withColumn("_half", half)
                .withColumn("shard", F.col("shard") + F.when(F.col("_right"), F.col("_half")).otherwise(0))
                .withColumn("_leaves", F.when(F.col("_leaves") == 1, 1).when(F.col("_right"), F.col("_leaves") - F.col("_half"))
                            .otherwise(F.col("_half")))
                .drop("_cut", "_widest", "_right", "_half"))
    return number_rows(tree.select(*rows.columns, F.col("shard").cast("int")), ["shard"], identity, "slot")


def document_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shards of all documents by equal bytes, with each text's size and checksum.

    A NULL text weighs one byte, as an empty one does, and has the checksum of no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (text_bytes(F.col("text")) + 1).alias("size"), F.crc32(text).alias("text_crc32"),
                            F.col("source").alias("_source"), F.col("lang").alias("_lang"), F.col("n_chars").alias("_n_chars"))
    placed = kd_shards(rows, ["_source", "_lang", "_n_chars"], ["doc_id", "size", "text_crc32"], shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
