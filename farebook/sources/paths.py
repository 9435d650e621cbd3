"""Path utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

import os
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move data files and partitions between directories on the same file system."""
    file_system, target_dir = resolve_path(spark, target)
    for status in file_system.listStatus(resolve_path(spark, source)[1]):
        name = status.getPath().getName()
        if name.startswith("_"):
            continue
        if not file_system.rename(status.getPath(), target_dir.suffix(f"/{name}")):
            raise OSError(f"could not move {name} from {source} to {target}")


def list_partition_entries(
    spark: SparkSession, table_path: str, column: str, values: Iterable | None = None
) -> dict:
    """Return the Hadoop file statuses in each existing ``column=value`` partition, by value.

    If ``values`` is given, only those partitions are listed, avoiding a full table listing.
    """
    file_system, root = resolve_path(spark, table_path)
    if values is None:
        statuses = file_system.listStatus(root) if file_system.exists(root) else []
        name_parts = [status.getPath().getName().partition("=") for status in statuses]
        values = [value for name, _, value in name_parts if name == column]
    paths = {value: root.suffix(f"/{column}={value}") for value in values}
    return {
        value: file_system.listStatus(path)
        for value, path in paths.items()
        if file_system.exists(path)
    }


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a committed file, ignoring markers and temporary output."""
    file_system, hadoop_path = resolve_path(spark, path)
    pending_dirs = [hadoop_path] if file_system.exists(hadoop_path) else []
    while pending_dirs:
        for status in file_system.listStatus(pending_dirs.pop()):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isFile():
                return True
            pending_dirs.append(status.getPath())
    return False


def require_disjoint_paths(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise ``ValueError`` if a target equals, contains or is inside the source or another target.

    Spark clears an overwritten directory before it reads, so an overlap would destroy the input.
    The source may be a glob.
    """
    file_system, pattern = resolve_path(spark, source)
    matches = [status.getPath() for status in file_system.globStatus(pattern) or []]
    paths_by_uri = {
        _canonical_uri(hadoop_path): source for hadoop_path in [pattern, *matches]
    }
    for target in targets:
        target_uri = _canonical_uri(resolve_path(spark, target)[1])
        for other_uri, other_path in paths_by_uri.items():
            if other_uri.startswith(target_uri) or target_uri.startswith(other_uri):
                raise ValueError(f"the target {target} overlaps {other_path}")
        paths_by_uri[target_uri] = target


def _canonical_uri(hadoop_path) -> str:
    uri = hadoop_path.toUri()
    path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{path.rstrip('/')}/"
