"""Every value a date ever had, with the days on which it was the published one, and what was known at each month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.parse import registry_attributes, type_landed
from tidemark.session import cut_lineage


def landed_vintages(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per accepted series, date and vintage start: the value of its latest fetch.

    Repeated fetches collapse in the map tasks already; only vintages are shuffled.  The
    result is stored, as several steps read it.
    """
    reduced = cut_lineage(type_landed(landed).groupBy("series_id", "date_text", "date", "realtime_start").agg(
        F.max(F.struct("fetched_at", "value")).alias("latest"), F.max(F.col("bad_date") | F.col("bad_start")).alias("bad")))
    accepted = (reduced.groupBy("series_id").agg(F.max("bad").alias("bad")).where("NOT bad")
                .join(registry_attributes(registry), "series_id").select("series_id", "frequency"))
    return reduced.join(accepted, "series_id").select("series_id", "frequency", "date", "realtime_start", "latest.value", "latest.fetched_at")


def join_versions(vintages: DataFrame) -> DataFrame:
    """Versions of each series date: neighbouring vintages with equal values become one.

    ``valid_from`` and ``valid_to`` (NULL for the last version) neither overlap nor leave
    holes; a value that returns after another one is a new version.
    """
    by_start = Window.partitionBy("series_id", "date").orderBy("realtime_start")
    changed = (F.row_number().over(by_start) == 1) | ~F.equal_null("value", F.lag("value").over(by_start))
    kept = vintages.select("series_id", "date", "value", "realtime_start", changed.alias("changed")).where("changed")
    return kept.select("series_id", "date", F.row_number().over(by_start).cast("bigint").alias("version"), "value",
                       F.col("realtime_start").alias("valid_from"), F.date_sub(F.lead("realtime_start").over(by_start), 1).alias("valid_to"))


def vintage_table(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """All versions of all accepted series; see :func:`join_versions`."""
    return join_versions(landed_vintages(landed, registry))


def _month(day: str) -> Column:
    """Number of the month of a day, counted from year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _last_month_end(day: str) -> Column:
    """Number of the last month that has ended by the end of a day."""
    return _month(day) - F.when(F.last_day(day) == F.col(day), 0).otherwise(1)


# Whole blocks of 2^k months that make up the months from `first` to `last`: at most two for each k.
_BLOCKS_SQL = """
    flatten(transform(sequence(0, int(log2(last - first + 1))), k -> transform(
        filter(array(
            struct(int(ceil(first / pow(2, k))) AS block, int(ceil(first / pow(2, k))) AS odd),
            struct(int(floor((last + 1) / pow(2, k))) - 1 AS block, int(floor((last + 1) / pow(2, k))) AS odd)),
            b -> b.odd % 2 = 1 AND ceil(first / pow(2, k)) < floor((last + 1) / pow(2, k))),
        b -> struct(k AS size, b.block AS block))))"""


def realtime_panel(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """For each series and month end, the newest date with a value known on that day, and that value.

    A series has the month ends from its first vintage to its latest fetch on which
    anything was known.  ``latest_value`` is what the date's value became later.

    A version is known over a range of months.  Instead of meeting each of them, it is
    noted with the few blocks of 1, 2, 4, ... months that make up the range; a month
    end then looks at the blocks around it.  So the work does not grow with the
    product of versions and months, also when values were withdrawn.
    """
    vintages = landed_vintages(landed, registry)
    versions = cut_lineage(join_versions(vintages))
    spans = vintages.groupBy("series_id").agg(F.min("realtime_start").alias("start"), F.to_date(F.max("fetched_at")).alias("stop")).select(
        "series_id", _month("start").alias("from_month"), _last_month_end("stop").alias("to_month")).where("from_month <= to_month")
    known = versions.where("value IS NOT NULL").join(spans, "series_id").select(
        "series_id", "date", _month("valid_from").alias("first"), F.least(F.coalesce(_last_month_end("valid_to"), "to_month"), "to_month").alias("last"))
    # Of the dates known over the same months only the newest counts.
    ranges = known.where("first <= last").groupBy("series_id", "first", "last").agg(F.max("date").alias("date"))
    newest = (ranges.select("series_id", "date", F.inline(F.expr(_BLOCKS_SQL)))
              .groupBy("series_id", "size", "block").agg(F.max("date").alias("date")))
    months = spans.select("series_id", F.expr("int(log2(to_month - from_month + 1))").alias("sizes"), F.explode(F.sequence("from_month", "to_month")).alias("month"))
    around = (months.select("series_id", "month", F.explode(F.sequence(F.lit(0), "sizes")).alias("size"))
              .withColumn("block", F.expr("shiftright(month, size)")))
    found = around.join(newest, ["series_id", "size", "block"]).groupBy("series_id", "month").agg(F.max("date").alias("date")).select(
        "series_id", "date", F.last_day(F.make_date(F.expr("month div 12"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"))
    latest = versions.where("valid_to IS NULL").select("series_id", "date", F.col("value").alias("latest_value"))
    valid = (F.col("valid_from") <= F.col("month_end")) & F.coalesce(F.col("month_end") <= F.col("valid_to"), F.lit(True))
    return found.join(versions, ["series_id", "date"]).where(valid).join(latest, ["series_id", "date"]).select(
        "series_id", "month_end", F.col("date").alias("last_date"), "value", F.datediff("month_end", "date").cast("bigint").alias("age_days"), "latest_value")
