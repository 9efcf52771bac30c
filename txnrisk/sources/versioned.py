"""Numbered, atomically committed folders under a root on any Hadoop file system.

Writers put each new version in ``<root>/v=<n>`` and commit it last: a
version counts once its commit marker exists, so a reader never picks up a
half-written version and an interrupted write leaves the previous one in
place. Siblings are never deleted. Listing goes through the session's
Hadoop file system, so local paths, HDFS and object stores behave alike.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MARKER = "_SUCCESS"
CLAIM = "_claimed"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(n, path, committed)`` for every ``v=<n>`` folder, ascending by n."""
    fs, hroot, _ = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            path = f"{root.rstrip('/')}/{name}"
            committed = bool(fs.exists(status.getPath().suffix(f"/{MARKER}")))
            out.append((int(name[2:]), path, committed))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    return [(n, p) for n, p, ok in list_versions(spark, root) if ok]


def next_version_path(spark: SparkSession, root: str, at_least: int = 1) -> str:
    taken = [n for n, _, _ in list_versions(spark, root)]
    n = max([at_least - 1, *taken]) + 1
    return f"{root.rstrip('/')}/v={n}"


def _create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if another writer has made it."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":  # Hadoop's local files are not created atomically, Java's are
        fs.mkdirs(hpath.getParent())
        return bool(jvm.java.io.File(hpath.toUri().getPath()).createNewFile())
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def claim_version(spark: SparkSession, root: str, at_least: int = 1) -> tuple[int, str]:
    """Number and path of a new version folder that no other writer can get."""
    n = max([at_least, *[n + 1 for n, _, _ in list_versions(spark, root)]])
    while not _create_new(spark, f"{root.rstrip('/')}/v={n}/{CLAIM}"):
        n += 1
    return n, f"{root.rstrip('/')}/v={n}"


def commit(spark: SparkSession, path: str, note: str = "") -> None:
    """Write the commit marker of a version folder, last."""
    fs, hpath, jvm = _fs_and_path(spark, f"{path.rstrip('/')}/{MARKER}")
    if fs.exists(hpath):
        return
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(note.encode("utf-8")))
    finally:
        stream.close()


def commit_note(spark: SparkSession, path: str) -> str:
    """What was written into the commit marker of a version folder."""
    fs, marker, jvm = _fs_and_path(spark, f"{path.rstrip('/')}/{MARKER}")
    stream = fs.open(marker)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{MARKER}")
