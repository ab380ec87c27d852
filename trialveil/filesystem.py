"""Small-file operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper that resolves all paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(root)
        self._hadoop = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root: str = self._hadoop.makeQualified(path).toString().rstrip("/")

    def url(self, path: str) -> str:
        """Return the fully qualified URL of a path, for use with Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, folder: str = "", pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        statuses = self._hadoop.listStatus(self._path(folder), glob_filter)
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, folder: str = "") -> None:
        self._hadoop.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a new file. Fails if the path already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, path: str, new_path: str) -> None:
        """Rename a file or folder, atomically where supported. Fails if ``new_path`` exists."""
        if self.exists(new_path):
            raise FileExistsError(self.url(new_path))
        destination = self._path(new_path)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(path), destination):
            raise OSError(f"could not create {self.url(new_path)}")

    def delete(self, path: str = "") -> None:
        """Delete a path recursively. Use only on paths the caller created in the current run."""
        self._hadoop.delete(self._path(path), True)

    def _path(self, path: str):
        return self._new_path(self.url(path))
