"""Small Hadoop file-system helpers, so that paths on HDFS or object stores work too."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def any_folder(spark: SparkSession, glob: str) -> bool:
    """Whether a glob matches at least one folder."""
    fs, p = _fs_path(spark, glob)
    return any(f.isDirectory() for f in fs.globStatus(p) or [])


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; atomic on HDFS and local file systems."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; it must be new."""
    if exists(spark, path):
        raise FileExistsError(path)
    staging = staging_path(path)
    fs, p = _fs_path(spark, staging)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, staging, path)


def staging_path(path: str) -> str:
    """A fresh sibling location for writing ``path`` before it is committed."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.staging-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at ``spark.checkpoint.dir`` and return the folder in use.

    Iterative jobs (LDA, connected components, id assignment) cut their
    lineage there, so an executor lost late in a long job does not force a
    recompute from the scan.  Only a local session without the setting gets a
    private temporary folder; a cluster without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailspark-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later steps read the stored rows, so neither a lost executor nor a second
    use computes them again.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    atexit.register(_remove, *_fs_path(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def _remove(hadoop_fs, path) -> None:
    try:
        hadoop_fs.delete(path, True)
    except (Py4JError, OSError):
        pass  # the session's JVM has already ended
