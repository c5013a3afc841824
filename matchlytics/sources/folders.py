"""File utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMPLETE = "_COMPLETE"
EDITION = "edition-"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, percent-encoded for libraries that expect URIs."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def mark(spark: SparkSession, folder: str, marker: str = COMPLETE) -> None:
    """Create an empty marker file in a folder. Overwriting the folder removes the marker."""
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{marker}")
    fs.create(hadoop_path, True).close()


def has_marker(spark: SparkSession, folder: str, marker: str = COMPLETE) -> bool:
    """Return whether the folder contains the marker file created by ``mark``."""
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{marker}")
    return not is_file(spark, folder) and fs.exists(hadoop_path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to an unused path."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    copy_args = *get_fs_and_path(spark, source), *get_fs_and_path(spark, target)
    file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration())


def list_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names of the folder's entries that start with ``prefix``."""
    return sorted(
        child.getPath().getName() for child in _glob_status(spark, folder, f"{prefix}*")
    )


def list_completed_children(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[str]:
    """Like ``list_children``, but return only subfolders with a completion marker."""
    markers = _glob_status(spark, folder, f"{prefix}*/{COMPLETE}")
    return sorted(marker.getPath().toString().split("/")[-2] for marker in markers)


def require_replaceable(
    spark: SparkSession, path: str, extra_globs: Sequence[str] = ()
) -> None:
    """Raise unless the path is unused or contains only previous job output.

    ``extra_globs`` matches any entries expected in this output besides Spark's own files.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_glob = (
        "{" + ",".join(["part-*", "_*", ".*", f"{EDITION}*", *extra_globs]) + "}"
    )
    n_total, n_expected = (
        len(_glob_status(spark, path, glob)) for glob in ("*", output_glob)
    )
    if fs.isFile(hadoop_path) or n_total != n_expected:
        raise FileExistsError(f"{path} holds something other than an earlier output")


@contextmanager
def replacing(
    spark: SparkSession, path: str, extra_globs: Sequence[str] = ()
) -> Iterator[str]:
    """Yield a staging folder to overwrite, and swap it with ``path`` if the block succeeds.

    Use this for outputs that other tools read from a fixed path. A failed write leaves the previous
    output intact, and ``resolve_readable_path`` locates it during a swap. After the swap it remains
    at ``<path>.spare`` until the next write. Only one writer per path is supported.
    """
    path = path.rstrip("/")
    staging_path = f"{path}.spare"
    swap_path = _swap_path(path)
    for folder in (path, staging_path, swap_path):
        require_replaceable(spark, folder, extra_globs)
    # Complete or roll back any interrupted swap first.
    _move(spark, swap_path, staging_path if exists(spark, path) else path)
    yield staging_path
    _move(spark, path, swap_path)
    _move(spark, staging_path, path)
    _move(spark, swap_path, staging_path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` for an output of ``replacing``, or its swap path if it is missing mid-swap.

    Nothing is moved, so readers need no write permission and cannot interfere with a writer.
    """
    is_mid_swap = not exists(spark, path) and exists(spark, _swap_path(path))
    return _swap_path(path) if is_mid_swap else path


def _swap_path(path: str) -> str:
    return f"{path.rstrip('/')}.swapping"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, source)
    if fs.exists(hadoop_path) and not fs.rename(
        hadoop_path, get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {source} to {target}")


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file under the path is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(files_df.agg(digest).first()[0])
