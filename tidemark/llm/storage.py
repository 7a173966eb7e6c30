"""Tables that one run keeps in the shared checkpoint folder, and row numbers without a global sort."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


class Workspace:
    """Intermediate tables of one run, below the folder that ``spark.checkpoint.dir`` names.

    A stored table is read back instead of recomputed, so a lost executor costs
    only the tasks of the current step, and Spark knows its size when it picks a join.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark)}/tidemark-llm/{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the stored copy."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: a gapless number from 0 for the rows of each ``group``.

    Rows are dealt into hash buckets of ``order``; a row's number is its rank in
    its bucket plus the rows of the buckets before it.  So no task sorts a whole
    group, however large it is.  Rows that agree in ``order`` share a bucket.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_rank", rank).join(starts, [*group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_rank")).drop("_bucket", "_rank", "_start"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
