"""Session and working-folder helpers.

Jobs write intermediate tables (splits, fitted model terms, quarantine lists)
under one shared folder so that lineage is cut and restarts can reuse them.
That folder is the cluster's ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private scratch folder made here.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ratecraft",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a fresh scratch folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = root.rsplit("/", 1)[0]
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ratecraft jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="ratecraft-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "checkpoints"))
    return _LOCAL_ROOTS[app]


def store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job that continues after a stop keeps what it has done for ``data_dir``.

    The folder depends only on the shared work folder, the data folder and ``name``, so a new
    process finds it again.  One process at a time may run the same job on the same data.
    """
    source = os.path.abspath(data_dir) if "://" not in data_dir else data_dir.rstrip("/")
    return f"{work_root(spark)}/ratecraft-stores/{hashlib.sha256(source.encode()).hexdigest()[:16]}/{name}"


class Workspace:
    """A run folder under the shared work root; every table written here is new.

    Nothing is ever deleted: each run takes its own folder, so a restart or a
    second run cannot clobber earlier output.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or work_root(spark)).rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:12]

    @property
    def folder(self) -> str:
        return f"{self.root}/ratecraft-runs/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet under this run and return the table read back."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(name)
        writer.parquet(path)
        return self.spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ratecraft`` importable in executor Python workers (once per application).

    Jobs that run Python inside tasks (``mapInPandas``) pickle functions of this
    package by reference.  When the package is not installed on the executors,
    a zip of it is added with ``addPyFile``, which Spark distributes itself.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="ratecraft-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "ratecraft"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="ratecraft")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
