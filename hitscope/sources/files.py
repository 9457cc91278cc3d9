"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and authority."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``. Paths with the same label sort by generation time."""
    return f"{parent.rstrip('/')}/{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It outlives any executor and goes when the application ends."""
    scratch_dir = make_unique_path(get_checkpoint_root(spark), label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it recursively when the context exits."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. Only local mode falls back to a temporary directory."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not root:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        root = tempfile.mkdtemp(prefix="hitscope-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(root)
    return root
