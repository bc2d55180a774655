"""Small file-system helpers through Hadoop's FileSystem API, so local, HDFS and object-store
paths behave alike. They touch metadata and marker files only, never table data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by an earlier attempt)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir`` or the
    SparkContext's checkpoint directory). Jobs keep their intermediate tables there.

    Only a local-mode session without one gets a new temporary folder; on a cluster an unset
    checkpoint folder is an error, since a machine-local folder is not shared.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's output under the checkpoint root."""
    return f"{checkpoint_root(spark)}/reelhouse/{label}-{uuid.uuid4().hex[:12]}"
