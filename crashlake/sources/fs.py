"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Version numbers of ``root/v=<n>`` folders that hold a _SUCCESS marker."""
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                try:
                    out.append(int(name[len(prefix):]))
                except ValueError:
                    continue
    return sorted(out)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return fs.exists(p)


def _pointers(fs, folder) -> list:
    """Pointer files in ``folder``, oldest first."""
    if not fs.exists(folder):
        return []
    files = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName().isdigit()]
    return sorted(files, key=lambda p: int(p.getName()))


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Name, time, bytes and number of files of each table in ``folder``: it changes when one of them does."""
    fs, p = _fs_and_path(spark, folder)
    tables = []
    for st in fs.listStatus(p):
        held = fs.getContentSummary(st.getPath())
        tables.append((st.getPath().getName(), st.getModificationTime(), held.getLength(), held.getFileCount()))
    return tuple(sorted(tables))


def set_current(spark: SparkSession, root: str, *parts: str) -> None:
    """Make the folders ``root/<part>`` together the current version of ``root``.

    Pointers are numbered files that are never replaced.  Each is written under a
    hidden name and renamed into place, so a crash at any moment leaves the previous
    pointer readable; a rename that fails raises.
    """
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs, folder = _fs_and_path(spark, f"{root.rstrip('/')}/_current")
    known = _pointers(fs, folder)
    number = int(known[-1].getName()) + 1 if known else 1
    hidden = path_class(folder, f".{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray("\n".join(parts).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(hidden, path_class(folder, f"{number:012d}")):
        raise OSError(f"version {parts[-1]} of {root} is written but could not be made current")


def current_parts(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders that make up the current version of ``root``; none before the first one."""
    fs, folder = _fs_and_path(spark, f"{root.rstrip('/')}/_current")
    known = _pointers(fs, folder)
    if not known:
        return []
    stream = fs.open(known[-1])
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def current_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version of ``root``, the last one where it has several; None before the first."""
    parts = current_parts(spark, root)
    return f"{root.rstrip('/')}/{parts[-1]}" if parts else None
