"""Directory utilities for any Hadoop-compatible file system. These never delete or overwrite files."""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat them literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="postvigil-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_run_timestamp() -> str:
    """Return the current UTC time formatted for use in output names."""
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


def make_run_path(spark: SparkSession, job_name: str) -> str:
    """Generate a unique path in the shared directory for a run with no explicit output directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/postvigil/{job_name}_{make_run_timestamp()}_{uuid.uuid4().hex[:8]}"


class OutputVersion(NamedTuple):
    """A committed output version."""

    label: str
    path: str


class VersionedOutput:
    """Output stored in numbered subdirectories of ``root``, each visible only once it has a commit marker.

    Every attempt writes to its own directory, so readers never see partial output from an interrupted run, and
    a rerun supersedes the previous version atomically. Existing versions are listed once, at construction.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._finished = list_folder(spark, f"{root}/_finished")
        prefixes = [
            name.partition("-")[0] for name in list_folder(spark, root) + self._finished
        ]
        self._numbers = itertools.count(
            1 + max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0)
        )

    def finished(self) -> list[OutputVersion]:
        """Return the committed versions, oldest first."""
        return [
            OutputVersion(name.partition("-")[2], f"{self.root}/{name}")
            for name in self._finished
        ]

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        return f"{self.root}/{self._finished[-1]}" if self._finished else None

    @contextmanager
    def attempt(self, label: str) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        name = f"{next(self._numbers):09d}-{label}"
        fs, version_dir = resolve_hadoop_path(self.spark, f"{self.root}/{name}")
        fs.mkdirs(version_dir)
        yield f"{self.root}/{name}"
        _, commit_marker = resolve_hadoop_path(
            self.spark, f"{self.root}/_finished/{name}"
        )
        fs.create(commit_marker, False).close()
        self._finished.append(name)
