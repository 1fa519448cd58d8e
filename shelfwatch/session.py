"""Session helpers: the settings every job assumes, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on: UTC day buckets, adaptive re-planning with
# skew splitting for the hot product, and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app: str = "shelfwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about 256 MB each,
    at least two waves of the cluster's cores.  Adaptive execution then
    coalesces small ones, so erring high is cheap."""
    return max(2 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))


def size_for_input(spark: SparkSession, location: str) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the tables under
    ``location`` (one listing, no data read) and return it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path).getLength()
    n = partitions_for(int(size), spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES // 2))
    return n


def ensure_utc(spark: SparkSession) -> None:
    """Day buckets and timestamp literals are UTC throughout the library."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage.  Only a local-mode session without that setting gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shelfwatch jobs")
        base = tempfile.mkdtemp(prefix="shelfwatch-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so that later reads neither recompute it nor depend on lost executors."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the work folder for one run of one job."""
    path = f"{work_dir(spark)}/shelfwatch/{purpose}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
