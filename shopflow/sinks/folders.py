"""Folders and small files on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, name: str) -> bool:
    fs, path = _path(spark, name)
    return fs.exists(path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    fs, path = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def read_text(spark: SparkSession, name: str) -> str:
    fs, path = _path(spark, name)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, name: str, text: str) -> None:
    fs, path = _path(spark, name)
    stream = fs.create(path, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def put_in_place(spark: SparkSession, written: str, target: str) -> bool:
    """Give a finished file or folder its name in one step; False if that name is taken, which leaves both as they are."""
    jvm = spark.sparkContext._jvm
    fs, path = _path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path):
        return False
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(_path(spark, written)[1]), fs.makeQualified(path), options)
    except Exception:
        if fs.exists(path):
            return False
        raise
    return True
