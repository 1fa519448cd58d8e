"""Loading the tables of one location for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import ensure_utc
from shelfwatch.sources.tables import read_table, scan_table

# The stored tables are a snapshot taken at this time; raw inputs (fetches,
# topic records, requests) arrive after it, until about INPUT_END.
SNAPSHOT_AS_OF = "2025-06-01T00:00:00+00:00"
INPUT_END = "2025-06-15T00:00:00+00:00"


class Tables:
    """The tables under one location, read with their fixed schemas."""

    def __init__(self, spark: SparkSession, location: str):
        ensure_utc(spark)
        self.spark = spark
        self.location = location

    def live(self, name: str) -> DataFrame:
        """Rows whose deleted_at is null (the column is dropped)."""
        return scan_table(self.spark, self.location, name, live_only=True)

    def all(self, name: str) -> DataFrame:
        """Every row, soft-deleted ones included."""
        return read_table(self.spark, self.location, name)

    def raw(self, name: str) -> DataFrame:
        """A raw input table (fetches, topic records, requests)."""
        return read_table(self.spark, self.location, name)
