"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "prepkit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the library expects.

    Adaptive execution stays on so that skewed joins are split and small
    shuffles are coalesced at run time; the session time zone is UTC so that
    zone-less timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only
    when it is unset and the session is local (a laptop or a test) does the
    library create a folder of its own and register it as the checkpoint
    folder; on a cluster a missing setting is an error, since executors would
    write to their own disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="prepkit-checkpoints-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint folder for written tables.

    With ``fresh`` the folder name carries a unique suffix so that separate
    runs never write into each other's output.
    """
    base = spark.conf.get("spark.prepkit.workDir", None) or checkpoint_dir(spark)
    name = "/".join(p.strip("/") for p in parts if p)
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}" if name else uuid.uuid4().hex[:12]
    path = f"{base.rstrip('/')}/prepkit/{name}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that are needed for a while; it is removed at the end."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that keeps a job's tables and checkpoints for one input folder.

    It is the same in every run and session that names the same shared folder,
    so a rerun overwrites, merges or resumes what the last one left there.
    """
    base = (spark.conf.get("spark.prepkit.workDir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_dir(spark))
    return f"{base.rstrip('/')}/prepkit/{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def side_by_side(jobs: Sequence[Callable], at_once: int = 4) -> list:
    """The results of ``jobs``, several of which run at a time.

    For jobs too small to fill a cluster by themselves. The first error is raised.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPool(min(at_once, len(jobs))) as pool:
        waiting = [pool.apply_async(inheritable_thread_target(job)) for job in jobs]
        return [w.get() for w in waiting]
