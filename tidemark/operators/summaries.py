"""Per-series and per-category summaries: scorecards, staleness, downsampling, landing checks."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import allowed_age_days
from tidemark.session import cut_lineage

# Relative standard deviation of the distinct-count sketches (well inside a 5% bound).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
DOWNSAMPLED_FREQUENCIES = ("d", "w")


def approx_value_quantiles(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each series' non-null values.

    A mergeable sketch per series with partial aggregation; every result is an
    actual value of the series.
    """
    q = F.percentile_approx("value", list(QUANTILES), accuracy)
    agg = latest.where(F.col("value").isNotNull()).groupBy("series_id").agg(
        F.count("value").alias("n"), q.alias("_q"))
    return agg.select("series_id", "n", *[F.col("_q")[i].alias(name) for i, name in
                                          enumerate(("p01", "p25", "p50", "p75", "p99"))])


def approx_distinct_dates(landed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct date texts and (date, vintage start) pairs per landed series."""
    return landed.groupBy("series_id").agg(
        F.greatest(F.approx_count_distinct("date", rsd), F.lit(1)).alias("dates"),
        F.greatest(F.approx_count_distinct(F.struct("date", "realtime_start"), rsd), F.lit(1)).alias("vintages"),
    )


def landing_duplicates(landed: DataFrame) -> DataFrame:
    """Per landed series: rows, distinct records, exact repeats, distinct fetches and dates.

    Exact repeats are first collapsed by a grouped count over the whole
    record (partial aggregation keeps repeats out of the shuffle); the distinct
    counts then run on the collapsed records.
    """
    record = ["series_id", "date", "value", "realtime_start", "realtime_end", "fetched_at"]
    records = landed.groupBy(*record).agg(F.count(F.lit(1)).alias("_copies"))
    return records.groupBy("series_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.count_distinct("date").alias("dates"),
    ).select("series_id", "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "fetches", "dates")


def stale_series(bounds: DataFrame, as_of_date: dt.date | str) -> DataFrame:
    """Series whose last observation is older than their frequency allows on ``as_of_date``."""
    age = F.datediff(F.lit(as_of_date).cast("date"), F.col("last_date"))
    return bounds.select("series_id", "frequency", "last_date", age.cast("bigint").alias("days_stale")).where(
        F.col("days_stale") > allowed_age_days("frequency"))


def monthly_downsample(filtered: DataFrame, frequencies=DOWNSAMPLED_FREQUENCIES) -> DataFrame:
    """Monthly mean, minimum, maximum and counts of every daily or weekly series."""
    rows = filtered.where(F.col("frequency").isin(*frequencies))
    return rows.groupBy("series_id", F.trunc("observation_date", "month").alias("month")).agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("obs"),
        F.count(F.lit(1)).alias("rows"),
    )


def exact_median(rows: DataFrame, keys: list[str], value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` without gathering a group in one task.

    1. A quantile sketch per group (mergeable, partial aggregation) brackets the
       middle ranks: the values at 0.5 -/+ 3/accuracy lie below and above
       them, as the sketch's rank error is at most n/accuracy.
    2. Values below the bracket are only counted; values inside it are
       reduced to (value, count) pairs, so ties collapse and the bracket holds
       a small share of each group.
    3. A running count over the bracket's distinct values finds the two
       middle ranks; their mean is the median (one value when n is odd).
    Groups without a non-null value get no row.
    """
    margin = 3.0 / accuracy
    vals = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    # One row per group: stored once, so Spark sees its size and does not shuffle
    # the rows of a large group to one task for this join.
    stats = cut_lineage(stats)
    located = vals.join(stats, list(keys), "inner")
    below = (located.where(F.col("_v") < F.col("_lo")).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_below")))
    bracket = (located.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (bracket.join(stats.select(*keys, "_n"), list(keys), "inner")
              .join(below, list(keys), "left")
              .withColumn("_upto", F.coalesce(F.col("_below"), F.lit(0)) + F.sum("_c").over(w)))
    # 1-based ranks of the two middle values (equal when n is odd).
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    first = F.min_by("_v", F.when(F.col("_upto") >= k1, F.col("_upto")))
    second = F.min_by("_v", F.when(F.col("_upto") >= k2, F.col("_upto")))
    picked = ranked.groupBy(*keys).agg(first.alias("_a"), second.alias("_b"))
    return picked.select(*keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * 0.5).alias("median"))


def category_month_summary(cleaned: DataFrame) -> DataFrame:
    """Per category and month: series reporting a value and the median year-over-year growth."""
    rows = (cleaned.where(~F.col("is_gap") & ~F.coalesce(F.col("is_anomaly"), F.lit(False)))
            .withColumn("month", F.trunc("date", "month")))
    # The median reads the rows more than once; stored, they are cleaned only once.
    rows = cut_lineage(rows.select("category", "month", "series_id", "value", "value_yoy_change"))
    counts = rows.groupBy("category", "month").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("series_id"))).alias("series"))
    medians = exact_median(rows, ["category", "month"], "value_yoy_change")
    return counts.join(medians, ["category", "month"], "left").select(
        "category", "month", "series", F.col("median").alias("median_yoy"))


def revision_lag(history: DataFrame) -> DataFrame:
    """Per series: how long after an observation date its first and its latest value were published.

    ``history`` is the vintage history (one row per series and date with
    ``first_published`` and ``last_published``).  Days are counted from the
    observation date; a long tail shows series that keep being revised.
    """
    first = F.datediff("first_published", "date")
    last = F.datediff("last_published", "date")
    return history.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("dates"),
        F.avg(first).alias("avg_days_to_first"),
        F.max(first).alias("max_days_to_first"),
        F.avg(last).alias("avg_days_to_latest"),
        F.max(last).alias("max_days_to_latest"),
        F.count_if(F.col("vintages") > 1).alias("revised_dates"),
    )


def series_scorecard(cleaned: DataFrame) -> DataFrame:
    """Bounds, statistics and quality counts of every cleaned series, in one aggregate."""
    kept = ~F.col("is_gap")
    value = F.when(kept, F.col("value"))
    return cleaned.groupBy("series_id").agg(
        F.min(F.when(kept, F.col("date"))).alias("first_date"),
        F.max(F.when(kept, F.col("date"))).alias("last_date"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.count_if(F.col("is_gap")).alias("gaps"),
        F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("anomalies"),
        F.count_if(kept).alias("kept_rows"),
    )


def series_health(registry: DataFrame, faults: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One scorecard row per catalog series: missing, rejected or ok, with its figures when ok.

    ``faults`` is the per-series fault table of the landed rows
    (:func:`tidemark.operators.parse.series_faults`).
    """
    card = series_scorecard(cleaned)
    base = registry.select("series_id").join(faults, "series_id", "left").join(card, "series_id", "left")
    landed = F.col("rows").isNotNull()
    rejected = (F.col("bad_dates") > 0) | (F.col("bad_starts") > 0)
    status = F.when(~landed, F.lit("missing")).when(rejected, F.lit("rejected")).otherwise(F.lit("ok"))
    ok = status == "ok"

    def when_ok(c):
        return F.when(ok, F.col(c))

    return base.select(
        "series_id", status.alias("status"),
        when_ok("first_date").alias("first_date"), when_ok("last_date").alias("last_date"),
        when_ok("n").alias("n"), when_ok("mean").alias("mean"), when_ok("stddev").alias("stddev"),
        when_ok("gaps").alias("gaps"), when_ok("anomalies").alias("anomalies"),
        F.when(ok, F.col("rows") - F.col("kept_rows")).alias("duplicates_dropped"),
    )
