"""What the cleaned series say together and about the year ahead: leading indicators, an activity index, forecasts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# Growth rates and correlations that agree to this many decimals count as equal.
DECIMALS = 9

LED_SERIES = "UNRATE"
LONGEST_LEAD = 24
LEAST_PAIRS = 36

UPWARD_SERIES = "PAYEMS"
LEAST_MONTHS = 60
# Directions that each pass over the scores improves at once, and the relative error that ends the passes.
DIRECTIONS = 16
TOLERANCE = 1e-12

LEAST_VALUES = 24
SMOOTHING = (0.1, 0.3, 0.5, 0.7, 0.9)


def monthly_growth(cleaned: DataFrame, growth: str) -> DataFrame:
    """Mean of a growth column per series and calendar month, without gap rows and outliers; months without growth have no row."""
    return cleaned.where(f"NOT is_gap AND NOT is_anomaly AND {growth} IS NOT NULL").groupBy(
        "series_id", F.trunc("date", "month").alias("month")).agg(F.avg(growth).alias("growth"))


def _varies(column: str) -> Column:
    return F.round(F.min(column), DECIMALS) != F.round(F.max(column), DECIMALS)


def _correlation(a: str, b: str) -> Column:
    """Pearson's correlation, NULL if a side is constant (where ``corr`` divides by zero)."""
    return F.covar_pop(a, b) / F.nullif(F.stddev_pop(a) * F.stddev_pop(b), F.lit(0.0))


def leading_indicators(cleaned: DataFrame, led: str = LED_SERIES) -> DataFrame:
    """For each series the lead, in months, at which its yearly growth goes best with the later growth of ``led``.

    ``correlation`` is Pearson's over ``pairs`` months.  Leads with few pairs, or with
    a side that does not vary, do not count.  ``rank`` 1 has the strongest correlation
    of either sign; equal ones share a rank, and of equal leads the shortest is taken.
    """
    growth = cut_lineage(monthly_growth(cleaned, "value_yoy_change"))
    # At most one row per month and lead, however many series there are.
    later = (growth.where(F.col("series_id") == led)
             .select(F.explode(F.sequence(F.lit(1), F.lit(LONGEST_LEAD))).alias("lead_months"), "month", F.col("growth").alias("led_growth"))
             .withColumn("month", F.expr("add_months(month, -lead_months)")))
    leads = (growth.where(F.col("series_id") != led).join(later, "month").groupBy("series_id", "lead_months")
             .agg(F.count(F.lit(1)).alias("pairs"), _correlation("growth", "led_growth").alias("correlation"),
                  (_varies("growth") & _varies("led_growth")).alias("varies"))
             .where(f"varies AND pairs >= {LEAST_PAIRS}")
             .withColumn("strength", F.round(F.abs("correlation"), DECIMALS)))
    best = cut_lineage(leads.groupBy("series_id").agg(
        F.max_by(F.struct("lead_months", "pairs", "correlation", "strength"), F.struct("strength", -F.col("lead_months"))).alias("best"))
        .select("series_id", "best.*").withColumn("band", F.floor(F.col("strength") * 1000)))
    # Ranked band by band, so that no task sorts all series.
    stronger = best.groupBy("band").agg(F.count(F.lit(1)).alias("n")).select(
        "band", F.coalesce(F.sum("n").over(Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    rank = F.col("ahead") + F.rank().over(Window.partitionBy("band").orderBy(F.desc("strength")))
    return best.join(stronger, "band").select("series_id", "lead_months", "pairs", "correlation", rank.cast("bigint").alias("rank"))


def _image(directions: np.ndarray) -> Callable:
    """Each task's share of Z'Z times ``directions``, where Z has a row of monthly scores per series."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(directions)
        for batch in batches:
            for places, scores in zip(batch["places"], batch["scores"]):
                at, z = places.values.to_numpy(), scores.values.to_numpy()
                total[at] += np.outer(z, z @ directions[at])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "share"])
    return run


def common_movement(series: DataFrame, months: int) -> np.ndarray:
    """The direction over ``months`` that holds most of the squares of all series: the largest principal component.

    ``series`` has arrays ``places`` (month numbers) and ``scores``.  Tasks return sums
    with a few numbers per month, never the series themselves.  All directions seen so
    far are combined anew after each pass (a block Krylov method), so a handful of passes is enough.
    """
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(months, min(DIRECTIONS, months))))[0]
    seen, images = np.zeros((months, 0)), np.zeros((months, 0))
    while True:
        shares = series.mapInArrow(_image(block), "cell long, share double").groupBy("cell").agg(F.sum("share").alias("total"))
        image = np.zeros(block.size)
        for cell, total in shares.collect():
            image[cell] = total
        image = image.reshape(block.shape)
        seen, images = np.hstack([seen, block]), np.hstack([images, image])
        inner = seen.T @ images
        sizes, mixes = np.linalg.eigh((inner + inner.T) / 2)
        top = seen @ mixes[:, -1]
        rest = np.linalg.norm(images @ mixes[:, -1] - sizes[-1] * top)
        for _ in range(2):
            image = image - seen @ (seen.T @ image)
        fresh, lengths, _ = np.linalg.svd(image, full_matrices=False)
        block = fresh[:, lengths > TOLERANCE * sizes[-1]]
        if rest <= TOLERANCE * sizes[-1] or not block.shape[1]:
            return top


def activity_index(cleaned: DataFrame) -> DataFrame:
    """One score per month: the common movement behind the growth of all monthly series, in standard deviations.

    Growth is scaled by each series' own mean and deviation, and a month without growth
    scores 0.  Series with growth in few months, or always the same, take no part.  The
    index rises with employment.  ``series`` counts those with growth in the month.
    """
    growth = monthly_growth(cleaned.where("frequency = 'm'"), "value_mom_change")
    scales = growth.groupBy("series_id").agg(F.avg("growth").alias("mean"), F.stddev_samp("growth").alias("spread"),
                                             F.count(F.lit(1)).alias("n"), _varies("growth").alias("varies"))
    scores = cut_lineage(growth.join(scales.where(f"varies AND n >= {LEAST_MONTHS}"), "series_id")
                         .select("series_id", "month", ((F.col("growth") - F.col("mean")) / F.col("spread")).alias("score")))
    # One row per calendar month.
    months = scores.groupBy("month").agg(
        F.count(F.lit(1)).alias("series"), F.sum("score").alias("total"),
        F.sum(F.when(F.col("series_id") == UPWARD_SERIES, F.col("score"))).alias("upward")).orderBy("month").collect()
    spark, schema = cleaned.sparkSession, "month date, activity double, series bigint"
    if not months:
        return spark.createDataFrame([], schema)
    first = months[0]["month"]
    place = (F.year("month") - first.year) * 12 + F.month("month") - first.month
    numbers = [(r["month"].year - first.year) * 12 + r["month"].month - first.month for r in months]
    by_series = cut_lineage(scores.withColumn("at", F.struct(place.alias("place"), "score")).groupBy("series_id").agg(F.collect_list("at").alias("at"))
                            .select(F.col("at.place").alias("places"), F.col("at.score").alias("scores")))
    sums = common_movement(by_series, numbers[-1] + 1)[numbers]
    has_upward = any(r["upward"] is not None for r in months)
    weight = sums @ np.array([(r["upward"] or 0.0) if has_upward else r["total"] for r in months])
    activity = np.copysign(1.0, weight) * sums / sums.std(ddof=1)
    return spark.createDataFrame([(r["month"], float(a), r["series"]) for r, a in zip(months, activity)], schema)


# Level and trend after one more value y, for smoothing p.a and p.b.
_GUESS = "(s.level + s.trend)"
_LEVEL = f"(p.a * y + (1 - p.a) * {_GUESS})"
_SMOOTHED = f"""
    transform(pairs, p -> aggregate(slice(series, 3, size(series) - 2),
        named_struct('level', series[1], 'trend', series[1] - series[0], 'squares', 0D),
        (s, y) -> named_struct('level', {_LEVEL}, 'trend', p.b * ({_LEVEL} - s.level) + (1 - p.b) * s.trend,
                               'squares', s.squares + (y - {_GUESS}) * (y - {_GUESS})),
        s -> named_struct('error', sqrt(s.squares / (size(series) - 2)), 'a', p.a, 'b', p.b, 'level', s.level, 'trend', s.trend)))"""
_NAIVE = "sqrt(aggregate(sequence(2, size(series) - 1), 0D, (s, i) -> s + pow(series[i] - series[i - 1], 2)) / (size(series) - 2))"


def forecast_series(cleaned: DataFrame) -> DataFrame:
    """Monthly and quarterly series a year ahead by double exponential smoothing (level and trend).

    Each series takes the pair of smoothing weights with the smallest error over its own
    past.  ``error`` and ``naive_error`` are root mean squares: of the forecasts one step
    ahead, and of repeating the value before.  NULL values, gap rows and outliers are left
    out, and series with few values get no forecast.
    """
    pairs = ", ".join(f"named_struct('a', {a}D, 'b', {b}D)" for a in SMOOTHING for b in SMOOTHING)
    # A series has one row per date, so its values are bounded by the calendar.
    series = (cleaned.where("frequency IN ('m', 'q') AND NOT is_gap AND NOT is_anomaly AND value IS NOT NULL")
              .groupBy("series_id", "frequency")
              .agg(F.max("date").alias("last_date"), F.sort_array(F.collect_list(F.struct("date", "value")))["value"].alias("series"))
              .where(F.size("series") >= LEAST_VALUES))
    fitted = series.withColumn("pairs", F.expr(f"array({pairs})")).withColumn("best", F.expr(f"array_min({_SMOOTHED})"))
    steps = F.expr("explode(sequence(1, if(frequency = 'm', 12, 4)))")
    return fitted.select("series_id", "frequency", "last_date", "best", F.expr(_NAIVE).alias("naive_error"), steps.alias("step")).selectExpr(
        "series_id",
        "if(frequency = 'm', add_months(trunc(last_date, 'month'), step), add_months(trunc(last_date, 'quarter'), 3 * step)) AS date",
        "best.level + step * best.trend AS forecast", "best.error AS error", "naive_error")
