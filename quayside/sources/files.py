"""File system helpers that use the Hadoop API to support any URI Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"
# Writer options that force the _SUCCESS marker even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark committed the last write that created or overwrote `folder`."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or a descendant, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return f"{fs.makeQualified(hadoop_path).toString()}/"

    return qualify_path(path).startswith(qualify_path(folder))


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a folder with a unique name that is removed when the application ends."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete `folder` now, only if this application created it with `create_temporary_folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


@contextmanager
def new_version(spark: SparkSession, parent: str, version: int) -> Iterator[str]:
    """Yield a unique output folder for `version`, and claim the version if the block succeeds.

    Folders from failed attempts are never reused. With concurrent writers, the first to finish
    claims the version; the others delete their folder and raise `RuntimeError`.
    """
    folder = f"{parent}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    yield folder
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    try:
        claim_file = fs.create(
            _resolve_hadoop_path(spark, _claim_path(parent, version))[1], False
        )
    except (Py4JJavaError, PySparkException):
        if not exists(spark, _claim_path(parent, version)):
            raise
        fs.delete(hadoop_path, True)
        raise RuntimeError(
            f"another writer committed version {version} of {parent}"
        ) from None
    with closing(claim_file):
        claim_file.write(hadoop_path.getName().encode())


def _claim_path(parent: str, version: int) -> str:
    return f"{parent}/_claims/{version}"


def _resolve_version_folder(
    spark: SparkSession, parent: str, version: int, folders: list[str]
) -> str:
    """Return the folder in the claim file, or the first if all writers failed before claiming."""
    if len(folders) == 1 or not exists(spark, _claim_path(parent, version)):
        return min(folders)
    fs, hadoop_path = _resolve_hadoop_path(spark, _claim_path(parent, version))
    with closing(fs.open(hadoop_path)) as claim_file:
        claimed_name = bytes(claim_file.readAllBytes()).decode()
    return min(folders, key=lambda folder: (not folder.endswith(claimed_name), folder))


def _version_glob_from(version: int) -> str:
    """Build a glob for eight-digit numbers >= `version`, so listings skip earlier versions."""
    digits = f"{version:08d}"
    higher_patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return f"{{{','.join([digits, *higher_patterns])}}}"


def list_committed_versions(
    spark: SparkSession, parent: str, last_part: str = "", since: int = 0
) -> dict[int, str]:
    """Map committed versions >= `since` to their `new_version` folders, in ascending order.

    A version under `parent` is committed once Spark has committed a write to its folder, or to
    the subfolder `last_part` if it has several parts.
    """
    marker = f"{last_part}/{_COMMIT_MARKER}".lstrip("/")
    fs, pattern = _resolve_hadoop_path(
        spark, f"{parent}/v{_version_glob_from(since)}-*/{marker}"
    )
    attempts: dict[int, list[str]] = {}
    for status in fs.globStatus(pattern) or ():
        folder = status.getPath().toString().removesuffix(f"/{marker}")
        attempts.setdefault(
            int(re.search(r"/v(\d+)-[^/]+$", folder).group(1)), []
        ).append(folder)
    return {
        version: _resolve_version_folder(spark, parent, version, attempts[version])
        for version in sorted(attempts)
    }
