"""Spark session defaults and the shared folder where jobs keep state and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every weft job relies on. Adaptive execution re-plans joins at runtime, coalesces
# small shuffle partitions and splits skewed join partitions (hot terms, hub URLs).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "weft",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with weft's defaults; cluster settings win where given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system, and it is an error when it is not. In a
    local run, a fresh private folder is created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="weft-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def is_missing_path(err: Exception) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return isinstance(err, AnalysisException) and err.getCondition() == "PATH_NOT_FOUND"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/weft-runs/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of a stored table inside a folder of tables."""
    return os.path.join(base, f"{name}.parquet")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``weft`` importable in Python workers (its UDFs are pickled by reference).

    The package is zipped once per SparkContext and added with ``addPyFile``; Spark copies the
    archive to every executor. Clusters that install the package on their workers get the same
    code either way.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="weft-pkg-"), "weft.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def stable(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan (merged postings,
    weights, the full-text index), so it is computed once instead of once per branch, and a
    lost executor re-reads it instead of recomputing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
