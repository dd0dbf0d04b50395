"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def get_session(app_name: str = "vigil", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one suited to these jobs.

    On a cluster the session normally exists already (spark-submit), and its
    settings win.  A session built here turns on adaptive execution, pins the
    time zone to UTC and keeps the web UI off.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` from the session.  Where it is unset, a local
    session (as in tests) gets a fresh private folder; a cluster has no folder
    that all of its machines share unless it is named, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="vigil-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A subfolder of the checkpoint folder for tables a job writes for itself."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def _located(spark: SparkSession, path: str):
    """A path of any file system Spark knows, with that file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(where)


def path_exists(spark: SparkSession, path: str) -> bool:
    system, where = _located(spark, path)
    return system.exists(where)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it is absent."""
    system, where = _located(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(where)) if system.exists(where) else []


def folder_key(spark: SparkSession, folder: str) -> str:
    """A short name for a folder that is the same however its path is written."""
    return hashlib.md5(_located(spark, folder)[1].toString().rstrip("/").encode()).hexdigest()[:12]


def materialize(df):
    """Write ``df`` to the checkpoint folder and return it with its lineage cut.

    Used where a job reads the same intermediate table several times (class
    counts, ranks, fitted statistics): later passes read the stored copy, and
    a lost executor costs a re-read instead of a recomputation from the raw
    extracts.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def contents_key(spark: SparkSession, paths: list[str]) -> str:
    """A short name for what is stored at some paths; it changes when a file there does."""
    seen = []
    for path in paths:
        system, where = _located(spark, path)
        files = system.listFiles(where, True) if system.exists(where) else None
        while files is not None and files.hasNext():
            status = files.next()
            seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(seen)).encode()).hexdigest()[:12]
