"""Session helpers: shared work folders for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, lakes or stream checkpoints put them
    here, because every executor can reach it.  When the setting is missing and
    the session runs in local mode, a fresh local folder is taken and set, which
    is what a test session needs; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="aerostar-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path for one run of a job: unique, under the shared folder, not yet created."""
    return f"{shared_root(spark)}/aerostar-work/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (``file:/...``, ``s3a://...``), as file scans report it."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def child_directories(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(name, qualified path)`` of the direct child directories of ``path``.

    One listing call on the driver, bounded by the number of children; this is
    the same listing Spark itself runs when it plans a scan of ``path``.
    """
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [
        (s.getPath().getName(), fs.makeQualified(s.getPath()).toString())
        for s in fs.listStatus(p)
        if s.isDirectory()
    ]


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created with :func:`new_work_dir`.

    Refuses any path outside the shared work area, so it cannot touch data
    named by an argument or a setting.
    """
    if "/aerostar-work/" not in path:
        raise ValueError(f"not a work folder of this library: {path}")
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files under ``source`` to the same places under ``target``.

    A folder that is missing in ``target`` is moved whole.  Files that are there already
    are left alone, so a move that was stopped can be run again.
    """
    p, fs = _hadoop_path(spark, source)
    to, target_fs = _hadoop_path(spark, target)
    if not fs.exists(p):
        return
    target_fs.mkdirs(to)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        place = path_of(to, name)
        if name.startswith(("_", ".")) or (not status.isDirectory() and fs.exists(place)):
            continue
        if status.isDirectory() and fs.exists(place):
            move_files(spark, status.getPath().toString(), place.toString())
        elif not fs.rename(status.getPath(), place):
            raise OSError(f"could not move {status.getPath()} to {place}")


def remove_folder_of_run(spark: SparkSession, path: str, run: str) -> None:
    """Delete a folder that this run created and named by its own unique ``run`` id."""
    if len(run) < 32 or not path.rstrip("/").endswith(f"/{run}"):
        raise ValueError(f"not a folder of run {run}: {path}")
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def skipped_names(spark: SparkSession, path: str) -> list[str]:
    """Files and folders under ``path`` that Spark's file sources leave out because of their names.

    Those are names that begin with ``_`` or ``.``.  What Spark itself puts beside its
    output (``_SUCCESS``, ``_temporary``, ``_spark_metadata``, checksums) is not reported.
    """
    root, fs = _hadoop_path(spark, path)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found, level = [], ""
    while True:
        for status in fs.globStatus(path_of(root, f"{level}[_.]*")) or []:
            name = status.getPath().getName()
            own = name in ("_SUCCESS", "_temporary", "_spark_metadata") or name.endswith(".crc")
            if not own and not (name.startswith("_") and "=" in name):
                found.append(status.getPath().toString())
        level += "[!_.]*/"
        if not fs.globStatus(path_of(root, level.rstrip("/"))):
            return sorted(found)
