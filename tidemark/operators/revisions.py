"""Value-level comparison of a prior and the current snapshot.

A revision is a series date present in both snapshots with two non-null
values that differ exactly.  Added or removed dates and changes to or from
NULL are not revisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_DETAILS = 10


def _is_revision() -> Column:
    prior, cur = F.col("value_prior"), F.col("value_current")
    return F.coalesce(prior.isNotNull() & cur.isNotNull() & (prior != cur), F.lit(False))


def revised_values(pairs: DataFrame) -> DataFrame:
    """Every revision with its absolute change."""
    return pairs.where(_is_revision()).select(
        "series_id", "date", "value_prior", "value_current",
        F.abs(F.col("value_current") - F.col("value_prior")).alias("absolute_change"))


def summarize_revisions(pairs: DataFrame, max_details: int = MAX_DETAILS) -> DataFrame:
    """Per series: revision count, largest absolute change (0.0 when none), earliest revisions.

    The details are chosen with a running count inside the series window, so
    at most ``max_details`` structs are ever collected per series.
    """
    w = Window.partitionBy("series_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    flagged = pairs.withColumn("_rev", _is_revision())
    ranked = flagged.withColumn("_rank", F.sum(F.col("_rev").cast("int")).over(w))
    change = F.abs(F.col("value_current") - F.col("value_prior"))
    detail = F.struct(
        F.col("date").alias("date"),
        F.col("value_prior").alias("value_prior"),
        F.col("value_current").alias("value_current"),
        change.alias("absolute_change"),
    )
    return ranked.groupBy("series_id").agg(
        F.count_if(F.col("_rev")).alias("revision_count"),
        F.coalesce(F.max(F.when(F.col("_rev"), change)), F.lit(0.0)).alias("max_absolute_change"),
        F.sort_array(F.collect_list(F.when(F.col("_rev") & (F.col("_rank") <= max_details), detail))).alias(
            "details"),
    )
