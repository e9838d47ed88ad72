"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any scheme Spark can write to (local, HDFS, object stores),
because they go through the same Hadoop configuration as the writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (scheme, authority, absolute path)."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toUri().toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that :func:`fresh_dir` named in this process; refuse any other."""
    if path not in _own_folders:
        raise ValueError(f"not removing {path!r}: it was not made by this run")
    fs, hpath = _path(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is absent."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate results: ``spark.checkpoint.dir``.

    The setting is read from the session. When it is unset and Spark runs in
    local mode, a private temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset setting is an error, since a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return str(root).rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="lexiframe-checkpoints-")
        sc.setCheckpointDir(root)
        return str(sc.getCheckpointDir()).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate results")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the scratch root."""
    path = f"{scratch_root(spark)}/lexiframe/{purpose}-{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path
