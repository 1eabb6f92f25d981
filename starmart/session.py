"""Spark session helpers: UTC time zone, adaptive execution, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Broadcast a join side only when its size is measured at runtime (shuffle statistics), never from a
    # planner estimate: the catalog and dimensions grow with the data.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen lines, listener levels, session lists) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starmart",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every starmart job expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All day, hour and weekday logic is defined in UTC; pin the session zone before planning."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a shared, fault-tolerant location and is read as is.  Only when it is
    unset (a local session, a test) do we create a folder of our own and register it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starmart-work/{name}-{uuid.uuid4().hex[:12]}"


#: Codec of the Parquet files of all steps and tables: ids in hexadecimal text and numbers take half the space of Spark's usual one.
COMPRESSION = "zstd"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return the stored rows.

    Cuts the lineage: steps that read the result more than once see the same rows, also after an executor
    is lost, and nothing before the write runs again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a path can be used with Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path



_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``starmart`` importable in the executors' Python workers (once per Spark application).

    Steps that run Python on executors (``mapInPandas``, ``applyInPandasWithState``) import their helper
    functions from this package.  The package is zipped into the shared work folder (any filesystem URI)
    and registered with ``addPyFile``, which is what ``--py-files`` does at submit time.
    """
    import io
    import zipfile

    import pyarrow.fs as pafs

    import starmart

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(starmart.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as bundle:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    bundle.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = work_dir(spark, "library") + "/starmart.zip"
    if "://" in target:
        fs, path = pafs.FileSystem.from_uri(target)
    else:
        fs, path = pafs.LocalFileSystem(), local_path(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
