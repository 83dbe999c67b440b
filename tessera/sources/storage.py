"""Work folders and commit checks on the cluster's shared file system.

Jobs that write intermediate or final tables put them under the folder named by
the session setting ``spark.checkpoint.dir``: on a cluster that is a shared
location (HDFS, object store) that every executor and a restarted driver can
see. Without the setting they go to a new folder below ``/tmp`` on Hadoop's
default file system, which is shared as well where there is a cluster.

All file-system calls go through Hadoop's ``FileSystem`` so that the same code
works for ``file:``, ``hdfs:`` and object-store paths.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "tessera"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job outputs.

    Reads ``spark.checkpoint.dir``, else the SparkContext's checkpoint folder.
    When neither is set, makes a new folder on the default file system the
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        fs, path = _fs_path(spark, f"/tmp/tessera-work-{uuid.uuid4().hex}")
        spark.sparkContext.setCheckpointDir(fs.makeQualified(path).toString())
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{_PACKAGE_FOLDER}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder path under the work root that is the same for every run of the
    same job on the same source path, for state that must survive restarts."""
    key = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{_PACKAGE_FOLDER}/{job}/by-source-{key}"


def next_version(root: str) -> str:
    """A new folder below ``root`` for a complete rewrite of what it holds.
    Names ascend with time; readers take the latest one that is complete, so a
    rewrite replaces the one before as a whole or not at all."""
    return f"{root}/{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:6]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete folder below ``root``, if there is one."""
    complete = [f"{root}/{name}" for name in child_folders(spark, root) if is_committed(spark, f"{root}/{name}")]
    return complete[-1] if complete else None


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into ``path`` finished (its ``_SUCCESS`` marker
    exists). A write that died part-way leaves no marker."""
    return exists(spark, f"{path}/_SUCCESS")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``, sorted; empty if it is missing."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and return a
    frame that reads it back, cutting the lineage. Unlike a cache, the copy
    survives the loss of executors."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)
