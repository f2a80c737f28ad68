"""Small file-system helpers through the session's Hadoop file system.

They work on any Hadoop URI the cluster can reach (local, HDFS, object
stores), so progress markers written by one driver are seen by the next.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return bool(fs.exists(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [str(found.getPath()) for found in fs.globStatus(hadoop_path) or []]


def files(spark: SparkSession, path: str) -> list[str]:
    """Data files at a path, which may be a file, a folder or a glob pattern; hidden ones are left out."""
    fs, hadoop_path = _resolve(spark, path)
    found, folders = [], list(fs.globStatus(hadoop_path) or [])
    while folders:
        status = folders.pop()
        if status.isDirectory():
            folders += [s for s in fs.listStatus(status.getPath()) if s.getPath().getName()[0] not in "._"]
        else:
            found.append(str(status.getPath()))
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, which may be compressed; empty for an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or replace a small text file, such as a progress marker."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
