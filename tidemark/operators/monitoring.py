"""Monitors over all series: late releases, unstable values and silent changes in a source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.parse import accepted_series, type_landed
from tidemark.operators.versions import landed_vintages
from tidemark.operators.vintages import latest_record
from tidemark.session import cut_lineage, deal_out

# The 5% limit of the two-sample Kolmogorov-Smirnov test, for large samples.
KS_LIMIT = 1.358
# Few, as each growth is repeated for every later year.
GROWTHS_PER_TASK = 100_000

# First date after last_date on which each frequency publishes; other frequencies repeat their commonest distance.
_NEXT_DATE_SQL = """
    CASE frequency
        WHEN 'd' THEN date_add(last_date, CASE dayofweek(last_date) WHEN 6 THEN 3 WHEN 7 THEN 2 ELSE 1 END)
        WHEN 'm' THEN add_months(trunc(last_date, 'month'), 1)
        WHEN 'q' THEN add_months(trunc(last_date, 'quarter'), 3)
        WHEN 'a' THEN add_months(trunc(last_date, 'year'), 12)
        ELSE date_add(last_date, usual_step) END"""


def release_monitor(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """When each series should publish next, judged by its own past, and whether that release is late.

    ``usual_lag_days`` is the (lower) median time from a date to its first publication.
    A release is 'late' if a fetch after its due date did not have it, 'unfetched' if
    there was no such fetch, 'scheduled' if it is not due on the day of the latest
    fetch of any series, and 'unknown' without a next date.
    """
    dates = landed_vintages(landed, registry).groupBy("series_id", "frequency", "date").agg(
        F.min("realtime_start").alias("first_start"), F.max("fetched_at").alias("fetched_at"))
    step = F.datediff("date", F.lag("date").over(Window.partitionBy("series_id").orderBy("date")))
    series = dates.withColumn("step", step).groupBy("series_id", "frequency").agg(
        F.max("date").alias("last_date"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY datediff(first_start, date))").cast("bigint").alias("usual_lag_days"),
        F.mode("step", deterministic=True).alias("usual_step"),
        F.to_date(F.max("fetched_at")).alias("last_fetch"))
    due = series.withColumn("next_date", F.expr(_NEXT_DATE_SQL)).withColumn("due_date", F.expr("date_add(next_date, int(usual_lag_days))"))
    # One row; it also counts fetches of rejected series.
    as_of = landed.agg(F.to_date(F.max("fetched_at")).alias("as_of"))
    status = (F.when(F.col("due_date").isNull(), "unknown").when(F.col("due_date") >= F.col("as_of"), "scheduled")
              .when(F.col("last_fetch") > F.col("due_date"), "late").otherwise("unfetched"))
    return due.crossJoin(F.broadcast(as_of)).select(
        "series_id", "last_date", "next_date", "usual_lag_days", "due_date", "last_fetch", status.alias("status"))


def series_revision_rate(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of each series' dates whose value changed from one fetch to the next, by month of the later fetch.

    ``instability_rank`` 1 is the least stable series of the month; equal rates share a rank.
    Only changes between two values count, not those to or from NULL.
    """
    accepted = cut_lineage(accepted_series(landed, registry).select("series_id"))
    values = cut_lineage(type_landed(landed).join(accepted, "series_id", "left_semi").groupBy("series_id", "date", "fetched_at").agg(
        latest_record()["value"].alias("value")))
    fetches = values.select("series_id", "fetched_at").distinct().withColumn(
        "fetch", F.row_number().over(Window.partitionBy("series_id").orderBy("fetched_at")))
    by_fetch = Window.partitionBy("series_id", "date").orderBy("fetch")
    compared = (values.join(fetches, ["series_id", "fetched_at"])
                .withColumn("before", F.lag(F.struct("fetch", "value")).over(by_fetch))
                # A fetch without this date may lie between the two.
                .where("before.fetch = fetch - 1")
                .select("series_id", "date", F.trunc("fetched_at", "month").alias("fetch_month"),
                        F.coalesce(F.col("value") != F.col("before.value"), F.lit(False)).alias("changed")))
    rates = (compared.groupBy("series_id", "fetch_month", "date").agg(F.max("changed").alias("changed"))
             .groupBy("series_id", "fetch_month").agg(F.count(F.lit(1)).alias("dates"), F.count_if("changed").alias("changed_dates"))
             .withColumn("revision_rate", F.col("changed_dates") / F.col("dates")))
    rank = F.rank().over(Window.partitionBy("fetch_month").orderBy(F.desc("revision_rate")))
    return rates.withColumn("instability_rank", rank.cast("bigint"))


def drift_monitor(cleaned: DataFrame) -> DataFrame:
    """Whether the growth rates of a year are distributed differently from those of all earlier years of the series.

    ``distance`` is the largest difference between the two cumulative distributions
    (two-sample Kolmogorov-Smirnov test).  Gap rows and outliers do not count.
    """
    growths = cleaned.where("NOT is_gap AND NOT is_anomaly AND value_mom_change IS NOT NULL").groupBy(
        "series_id", F.year("date").alias("of_year"), F.col("value_mom_change").alias("growth")).agg(F.count(F.lit(1)).alias("n"))
    growths = cut_lineage(growths)
    years = F.collect_set("of_year").over(Window.partitionBy("series_id"))
    # Each growth is part of the tests of its own and of all later years; equal growths are one row.
    tests = (deal_out(growths, growths.count(), "series_id", rows_per_task=GROWTHS_PER_TASK)
             .withColumn("years", years).withColumn("year", F.explode(F.expr("filter(years, y -> y >= of_year)")))
             .groupBy("series_id", "year", "growth").agg(
                 F.sum(F.expr("if(of_year = year, n, 0)")).alias("own"), F.sum(F.expr("if(of_year < year, n, 0)")).alias("earlier")))
    test = Window.partitionBy("series_id", "year")
    upto = test.orderBy("growth")
    share = lambda c: F.sum(c).over(upto) / F.nullif(F.sum(c).over(test), F.lit(0))
    distances = tests.select("series_id", "year", "own", "earlier", F.abs(share("own") - share("earlier")).alias("distance"))
    found = distances.groupBy("series_id", "year").agg(
        F.sum("own").alias("growths"), F.sum("earlier").alias("earlier_growths"), F.max("distance").alias("distance")).where("earlier_growths > 0")
    limit = F.lit(KS_LIMIT) * F.sqrt((F.col("growths") + F.col("earlier_growths")) / (F.col("growths") * F.col("earlier_growths")))
    return found.withColumn("drifted", F.col("distance") > limit)
