"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI without a trailing slash."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """List entry names, skipping those Spark hides. A missing directory gives an empty list."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def check_replaceable(self, directory: str, pattern: str) -> None:
        """Raise unless all visible entries match `pattern`, to avoid overwriting the wrong path."""
        for name in self.names(directory):
            if not re.fullmatch(pattern, name):
                raise FileExistsError(
                    f"{directory} holds {name}, which is no earlier output"
                )

    def matching(self, parent: str, prefix: str, name: str) -> list[str]:
        """List the files named `name` in subdirectories of `parent` that start with `prefix`."""
        escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{parent}/{prefix}")
        fs, pattern = self._locate(f"{escaped_prefix}*/{name}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(pattern) or ()
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, source_path = self._locate(source)
        target_path = self._path_class(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        fs, temp_path = self._locate(f"{path}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> str:
        """Return a unique directory path starting with `prefix` and register it for `discard`."""
        directory = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(directory)
        return directory

    def discard(self, directory: str) -> None:
        """Delete a directory returned by `new_folder`. Any other path raises `PermissionError`."""
        if directory not in self._made:
            raise PermissionError(f"{directory} was not made by this run")
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
