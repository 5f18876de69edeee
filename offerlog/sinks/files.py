"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any path Spark can write (local, HDFS, object stores), since
they go through the same Hadoop client as Spark's own writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _glob_escape(path: str) -> str:
    """``path`` with the characters that Hadoop globs treat specially escaped."""
    return "".join("\\" + c if c in "\\*?[]{}" else c for c in path)


def committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` holding a ``_SUCCESS`` marker, sorted.

    One glob over the markers, rather than a check per folder, so the cost
    is one listing however many folders there are.
    """
    fs, p = _fs(spark, f"{_glob_escape(path.rstrip('/'))}/*/_SUCCESS")
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(s.getPath().getParent().getName() for s in found)


def glob(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Paths below ``path`` that match ``pattern``, sorted."""
    fs, p = _fs(spark, f"{_glob_escape(path.rstrip('/'))}/{pattern}")
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``, sorted; empty when it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def move_along(spark: SparkSession, paths: list[str]) -> None:
    """Create an empty folder at the first path and rename it to each of the others in turn."""
    if not paths:
        return
    fs, at = _fs(spark, paths[0])
    fs.mkdirs(at)
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path in paths[1:]:
        there = as_path(path)
        if not fs.rename(at, there):
            raise OSError(f"could not move {at.toString()} to {path}")
        at = there


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, such as a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, millis, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, such as a stream's metadata."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
