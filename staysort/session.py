"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "staysort", extra: dict | None = None) -> SparkSession:
    """A local session tuned for small inputs; on a cluster use the cluster's session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and written tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh private folder, because there every task shares the
    machine; a cluster session without it is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="staysort-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the work folder for one table of this run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """A stable path below the work folder, for tables that later runs reuse."""
    return f"{work_dir(spark)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark itself resolves it to."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme and host that Spark itself resolves it to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Hadoop's names for S3 are one store here."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas functions), once per application.

    The package is zipped on the driver and handed to ``addPyFile``, which
    serves it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="staysort-py-"), f"staysort-{uuid.uuid4().hex[:8]}")
    sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(root), "staysort"))
    _SHIPPED.add(sc.applicationId)
