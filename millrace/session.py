"""Session-level helpers: the shared work folder, run directories and file-system calls.

Every job that writes puts its output under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder Spark uses for reliable checkpoints), so that
executors on every host can read what another host wrote.  File-system calls go through
Hadoop's ``FileSystem`` API so that the same code works on HDFS, object stores and local
disks.  Only metadata (names, sizes, counts) ever reaches the Spark driver.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import millrace

# Python workers may not have this package installed: ship its functions by value.
cloudpickle.register_pickle_by_value(millrace)

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The cluster's ``spark.checkpoint.dir`` is used when it is set.  Only a local-mode
    session without that setting (a test or a laptop run) gets a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir() is "<root>/<uuid>"; keep writing beside it.
            return current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (not created)."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "millrace-work", *parts])


def run_stamp(at: _dt.datetime | None = None) -> str:
    """``yyyyMMdd_HHmmss`` in UTC, plus a short unique suffix so runs never collide."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return at.strftime("%Y%m%d_%H%M%S") + "_" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, job: str, at: _dt.datetime | None = None) -> str:
    """A fresh, not yet existing directory for one run of ``job``."""
    return work_dir(spark, job, "run_" + run_stamp(at))


# ---------------------------------------------------------------------------
# Hadoop FileSystem access (driver side, metadata only)
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    is_dir: bool


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority added)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI, with blanks and such encoded, for readers and writers other than Hadoop's."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toUri().toString())


def glob_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """Files matching a glob, as Spark's file index would resolve it (no recursion)."""
    fs, p = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(p)
    out: list[FileInfo] = []
    if statuses is None:
        return out
    for st in statuses:
        if st.isDirectory():
            for child in fs.listStatus(st.getPath()):
                out.append(FileInfo(str(child.getPath().toString()), int(child.getLen()), bool(child.isDirectory())))
        else:
            out.append(FileInfo(str(st.getPath().toString()), int(st.getLen()), False))
    return out


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [
        FileInfo(str(st.getPath().toString()), int(st.getLen()), bool(st.isDirectory()))
        for st in fs.listStatus(p)
    ]


def data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Data files below ``path``, recursively, skipping ``_`` and ``.`` marker files.

    Folders are listed one by one: a recursive listing by Hadoop also looks up the owner and rights
    of every file, which takes a process of its own for each file on a local disk.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out, folders = [], [p]
    while folders:
        for st in fs.listStatus(folders.pop()):
            if st.isDirectory():
                folders.append(st.getPath())
                continue
            file = str(st.getPath().toString())
            if not file.rsplit("/", 1)[-1].startswith(("_", ".")):
                out.append(FileInfo(file, int(st.getLen()), False))
    return out


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (one metadata call)."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; fails if it exists, so of two writers only one succeeds."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = _jvm(spark)
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename where the file system offers one (HDFS, local)."""
    fs, p = _fs_and_path(spark, src)
    _, q = _fs_and_path(spark, dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p, q))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a path this library created earlier in the same run (staging, temp copies)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_paths(spark: SparkSession, urls: Iterable[str]) -> list[str]:
    """The paths behind file URLs as ``DataFrame.inputFiles`` lists them, with ``%20`` and such decoded."""
    path, uri = _jvm(spark).org.apache.hadoop.fs.Path, _jvm(spark).java.net.URI
    return [str(path(uri(url)).toString()) for url in urls]


def file_path(spark: SparkSession, url: str) -> str:
    """The path behind one file URL."""
    return file_paths(spark, [url])[0]


def glob_escape(text: str) -> str:
    """``text`` as a glob pattern that matches only itself."""
    return "".join("\\" + c if c in "*?[]{}\\" else c for c in text)


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path lies inside the other (or they are equal)."""
    qa = qualify(spark, a).rstrip("/") + "/"
    qb = qualify(spark, b).rstrip("/") + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def refuse_overlap(spark: SparkSession, inputs: list[str], destination: str) -> None:
    """Raise when writing ``destination`` could delete or corrupt one of ``inputs``."""
    for src in inputs:
        if overlaps(spark, src, destination):
            raise ValueError(f"destination {destination!r} overlaps input {src!r}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
