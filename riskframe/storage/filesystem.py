"""File operations using the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

import re
from codecs import BOM_UTF8
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Join path components onto a base directory or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def uri_to_path(uri: str) -> str:
    """Decode a URI reported by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file."""
    fs, hadoop_path = resolve(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return len(reader.getRowGroups())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within its file system."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.rename(hadoop_path, resolve(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_first_non_whitespace_byte(spark: SparkSession, path: str) -> bytes:
    """Return a file's first byte after any BOM and whitespace, or empty bytes if there is none."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        while chunk := bytes(stream.readNBytes(4096)):
            if stripped := chunk.removeprefix(BOM_UTF8).lstrip():
                return stripped[:1]
    return b""


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
