"""Hadoop FileSystem API wrapper for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists paths and manages small control files, using the same file systems and credentials as Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._own_folders = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, which resolves the same in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def _matches(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path)

    def _as_text(self, java_array) -> list[str]:
        """Convert a Java array to strings in bulk, avoiding several Py4J round trips per element."""
        return (
            self._jvm.scala.Predef.genericWrapArray(java_array)
            .mkString("\0")
            .split("\0")
            if java_array
            else []
        )

    def any_match(self, pattern: str) -> bool:
        return bool(self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        return sorted(
            self._as_text(
                self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
                    self._matches(pattern)
                )
            )
        )

    def first_empty(self, patterns: Sequence[str]) -> str | None:
        """Return the first matching zero-byte file, if any. Spark's readers silently skip such files."""
        for statuses in map(self._matches, patterns):
            for index, status_text in enumerate(self._as_text(statuses)):
                if "length=0;" in status_text and statuses[index].getLen() == 0:
                    return statuses[index].getPath().toString()
        return None

    def stamp(self, path: str) -> str:
        """Return a fingerprint that changes when a file is rewritten or a directory's direct children change."""
        fs, hadoop_path = self._locate(path)
        return f"{fs.getFileStatus(hadoop_path).getModificationTime():x}{self.total_size(path):x}"

    def total_size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def touch(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, True).close()

    def create(self, path: str, content: str | bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was written by another run")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory in one operation. An existing file can be overwritten, but a directory cannot."""
        fs, source_path = self._locate(source)
        target_path = self._path(target)
        if fs.isDirectory(target_path):
            raise FileExistsError(f"there is a folder at {target}")
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            # Some file systems only replace an existing file when the rename has the OVERWRITE option.
            hadoop = self._jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), self._configuration).rename(
                source_path, target_path, options
            )

    def make_folder(self, path: str, temporary: bool = False) -> None:
        """Create a directory, failing if the path exists. If `temporary`, delete it on application exit."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(f"cannot make a new folder at {path}")
        self._own_folders.add(path)
        if temporary:
            fs.deleteOnExit(hadoop_path)

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory created by this client. Raise `PermissionError` for any other path."""
        if path not in self._own_folders:
            raise PermissionError(f"{path} was not made by this run")
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        self._own_folders.remove(path)
