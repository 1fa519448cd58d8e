"""Intermediate tables of multi-step jobs, written to the shared work folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation.  Shuffle files of a finished step are released with it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import fresh_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _released_shuffles(spark: SparkSession):
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


class Stage:
    """One written table: ``table()`` reads it, ``discard()`` deletes it."""

    def __init__(self, df: DataFrame, purpose: str):
        self.spark, self.schema = df.sparkSession, df.schema
        self.path = f"{fresh_dir(self.spark, purpose)}/table"
        with _released_shuffles(self.spark):
            df.write.option("compression", "zstd").parquet(self.path)

    def table(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the table.  Only this object made it, in this run."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table."""
    return Stage(df, purpose).table()
