"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count(spark: SparkSession, path: str) -> int:
    """Return the number of files at or under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories created by the current run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a short string to a new file."""
    staging_path = f"{path}.pending"
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
