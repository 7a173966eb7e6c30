"""Comparison of the landed observations with what the API last sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.vintages import dedup_latest
from tidemark.plans.ingest import STATUS_OK, ingested_rows, manifest_inputs
from tidemark.session import cut_lineage


def reconcile_landing(responses: DataFrame, landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Every date on which the landed rows and the latest good response of a series disagree, with both values.

    ``issue`` is 'not_landed' for a date that was sent only, 'not_sent' for one that
    landed only, 'other_vintage' if the values differ and come from different vintages,
    and 'conflict' if they differ within one.  A request may start later than the landed
    history, so dates before the first one sent are no issue.  A rejected series has not landed.
    """
    sent = cut_lineage(ingested_rows(manifest_inputs(responses, registry).where(F.col("status") == STATUS_OK), registry)
                       .groupBy("series_id", "date").agg(F.max(F.struct("realtime_start", "value")).alias("sent")))
    asked = sent.groupBy("series_id").agg(F.min("date").alias("first_sent"))
    held = (dedup_latest(landed, registry).join(asked, "series_id").where("date >= first_sent")
            .select("series_id", "date", F.struct("realtime_start", "value").alias("landed")))
    issue = F.expr("""CASE WHEN landed IS NULL THEN 'not_landed' WHEN sent IS NULL THEN 'not_sent'
                           WHEN sent.value <=> landed.value THEN NULL
                           WHEN sent.realtime_start <> landed.realtime_start THEN 'other_vintage' ELSE 'conflict' END""")
    return (sent.join(held, ["series_id", "date"], "full").withColumn("issue", issue).where("issue IS NOT NULL")
            .select("series_id", "date", "issue", F.col("sent.value").alias("sent_value"), F.col("landed.value").alias("landed_value")))
