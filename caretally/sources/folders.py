"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the fully qualified path as an encoded URI, for non-Spark readers."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the immediate child files and directories."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._path(self._root, name))

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Like :meth:`create_text`, but for binary content."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(self._root, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to ``name``, which must not already exist."""
        source = self._path(self._root, temp_name)
        target = self._path(self._root, name)
        if self.has(name) or not self._files.rename(source, target):
            raise FileExistsError(f"{self.location}/{name}")

    def _entries(self) -> list:
        return list(self._files.listStatus(self._root)) if self.exists() else []
