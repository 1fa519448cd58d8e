"""Stored tables: scans with fixed schemas, derived ids, appends and versioned writes.

Tables live as Parquet under a *location* folder, one ``<name>.parquet`` per
table.  A job never overwrites what it reads: results are written to a new
version folder and readers pick the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.expressions import ts_literal
from shelfwatch.schemas import TABLE_SCHEMAS

# Hashed ids live in [2**62, 2**63): positive, and far from sequence-style ids.
_HASH_MASK = (1 << 62) - 1
_HASH_BASE = 1 << 62


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table with its fixed schema; soft-deleted rows included."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(location, name))


def live(df: DataFrame) -> DataFrame:
    """Rows whose ``deleted_at`` is null."""
    return df.where(F.col("deleted_at").isNull())


def scan_table(spark: SparkSession, location: str, name: str, live_only: bool = True) -> DataFrame:
    """Read a stored entity table, hiding soft-deleted rows unless asked not to."""
    df = read_table(spark, location, name)
    if live_only and "deleted_at" in df.columns:
        df = live(df).drop("deleted_at")
    return df


def hashed_id(namespace: str, *keys: Column | str) -> Column:
    """A stable 64-bit id derived from a natural key.

    Re-running a job gives the same ids, so merges and appends are idempotent.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(namespace), *cols)
    return h.bitwiseAND(F.lit(_HASH_MASK)).bitwiseOR(F.lit(_HASH_BASE))


def assert_unique(df: DataFrame, column: str) -> DataFrame:
    """Fail the job if ``column`` repeats (a derived id collided).

    The check counts repeated values of that one column (a partial aggregate
    that shuffles only the column) and is attached as a scalar subquery, so
    the rows themselves are not reshuffled."""
    repeated = (df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.count(F.lit(1))).scalar())
    # A filter predicate, so the optimizer cannot prune the check away.
    check = F.when(repeated > 0, F.raise_error(F.lit(f"duplicate {column} in merged table"))).otherwise(F.lit(True))
    return df.where(check)


def append_rows(existing: DataFrame, new_rows: DataFrame, as_of, id_col: str = "id") -> DataFrame:
    """The table after appending ``new_rows``.

    ``new_rows`` carries its own derived ``id``; rows whose id is already in
    the table are skipped, so retrying the same batch adds nothing.  Audit
    columns are filled with ``as_of``.
    """
    stamp = ts_literal(as_of)
    fresh = (new_rows.join(existing.select(id_col), id_col, "left_anti")
             .withColumn("created_at", stamp).withColumn("updated_at", stamp)
             .withColumn("deleted_at", F.lit(None).cast("timestamp")))
    return existing.unionByName(fresh.select(*existing.columns))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one complete version of a table; a retry of the same version
    rewrites the same folder.  Spark's ``_SUCCESS`` marker is written last and
    marks the version complete."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def publish(df: DataFrame, root: str, *split_by: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its folder.
    Columns in ``split_by`` become folders, so that readers of one value skip the rest.

    The version number follows every version folder already there, complete
    or not, and the write fails rather than replace existing files: a job
    given a folder never deletes what it finds in it."""
    spark = df.sparkSession
    fs, hpath = _fs(spark, root)
    taken = [0]
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                taken.append(int(name.split("=", 1)[1]))
    path = version_path(root, max(taken) + 1)
    df.write.mode("errorifexists").partitionBy(*split_by).parquet(path)
    return path


def publish_split(decoded: DataFrame, root: str) -> DataFrame:
    """Write decoded rows as the next version under ``root``, the rejected ones
    (those with a ``reason``) in a folder of their own, and return the accepted ones.
    So a quarantine costs no second pass over the input."""
    rows = decoded.withColumn("accepted", F.col("reason").isNull())
    return decoded.sparkSession.read.schema(rows.schema).parquet(publish(rows, root, "accepted")).where("accepted").drop("accepted")


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    numbers = sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("version="))
    done = lambda number: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version_path(root, number), "_SUCCESS")
    return [number for number in numbers if fs.exists(done(number))]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``, or None."""
    complete = complete_versions(spark, root)
    return version_path(root, complete[-1]) if complete else None


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single
    file as a one-file glob (the source only takes folders or globs)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile() and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))
