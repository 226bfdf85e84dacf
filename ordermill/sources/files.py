"""File operations that Spark's readers and writers do not provide, for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, xxhash64


def join_path(base: str, *parts: str) -> str:
    """Join path segments to a base path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def fingerprint_path(spark: SparkSession, location: str) -> str:
    """Hash the name, size and modification time of a file or of all files in a directory, without reading content."""
    files_df = spark.read.load(str(location), "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    return str(files_df.agg(F.sum(file_hash.cast("decimal(28,0)"))).collect()[0][0])


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        fs, path = self._open(location)
        return fs.exists(path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, path = self._open(directory)
        if not fs.exists(path):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        if len(paths) == 0:
            return []
        # Fetch all paths as one string, `{a,b}`, because a Py4J call per path is too slow for a long-running stream.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        prefix = join_path(paths[0].getParent().toString(), "")
        return sorted(
            listing.removeprefix("{" + prefix).removesuffix("}").split("," + prefix)
        )

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI, with scheme and authority, so that locations can be compared."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toString()

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, location: str, text: str) -> None:
        """Atomically create or replace a small UTF-8 file, so that readers never see a partial write."""
        fs, path = self._open(location)
        path = fs.makeQualified(path)
        uri = path.toUri()
        # On a local or mounted disk, Hadoop's rename is not atomic: it deletes the old file first.
        if uri.getScheme() == "file":
            temp_path = Path(f"{uri.getPath()}.draft")
            temp_path.write_text(text, encoding="utf-8")
            temp_path.replace(temp_path.with_suffix(""))
            return
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(
            self._jvm, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(uri, self._settings)
        file_context.rename(temp_path, path, options)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        fs, path = self._open(target)
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(self._path(source), path):
            raise OSError(f"cannot move {source} to {target}")

    def create_temporary_folder(self, directory: str) -> Callable[[], None]:
        """Create a directory that is deleted on Spark application exit, and return a callback to delete it earlier."""
        fs, path = self._open(directory)
        if fs.exists(path) or not fs.mkdirs(path):
            raise OSError(f"cannot create {directory}")
        fs.deleteOnExit(path)

        def cleanup() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return cleanup

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path


def parquet_writer(df: DataFrame, dense: bool = False) -> DataFrameWriter:
    """Return a writer for `df`. `dense` enables Zstandard and delta encoding, which stores ascending IDs compactly.

    Use `dense` for large fact tables. Spark chooses broadcast joins by file size, so it would underestimate the size
    of a lookup table written this way.
    """
    # Parquet falls back to delta encoding only when a column's dictionary is full, so keep the dictionary small.
    options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.dictionary.page.size": 64 << 10,
    }
    return df.write.options(**options) if dense else df.write
