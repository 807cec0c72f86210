"""Where jobs keep the tables, checkpoints and ledgers they write.

Jobs that persist anything (hourly loads, streams, dumps, quarantines, graph
iterations) write under the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage every executor can reach. Only when the setting
is absent on a local-mode session (tests, a laptop) is a fresh private folder
chosen and installed as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="objlog-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def complete_folders(spark: SparkSession, parent: str, part: str) -> list[str]:
    """Folders below ``parent`` whose table ``part`` was written to its end, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/{part}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent().getParent()) for f in found or [])
