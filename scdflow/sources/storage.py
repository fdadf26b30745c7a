"""Shared-storage helpers: where jobs put the folders they write.

Jobs never invent machine-local scratch space.  Unless a caller passes an
explicit location, outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, or where that is unset under the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the warehouse folder of the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file (or nothing)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The UTF-8 text of a small file, or None when there is no such file."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small UTF-8 file unless there is one; False if there is.

    The file appears whole, by a renaming.  Shared file systems such as HDFS refuse
    to rename onto an existing file, so only one of several writers of a path
    succeeds.  A local disk would replace it, hence the look beforehand.
    """
    fs, hpath = _fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.draft-{uuid.uuid4().hex[:12]}")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.exists(hpath) and fs.rename(draft, hpath):
        return True
    fs.delete(draft, False)
    if not fs.exists(hpath):
        raise OSError(f"could not write {path}")
    return False


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker into ``folder`` (for writes made of several jobs)."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS"), True)
    out.close()


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Move a file or folder to a name that is free."""
    fs, hpath = _fs(spark, path)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not rename {path} to {new}")


def list_below(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Paths below ``path`` that match a glob pattern, relative to it."""
    fs, hpath = _fs(spark, f"{path}/{pattern}")
    depth = pattern.count("/") + 1
    return sorted("/".join(st.getPath().toString().rsplit("/", depth)[1:]) for st in fs.globStatus(hpath) or [])
