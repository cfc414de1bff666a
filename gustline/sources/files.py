"""Basic file operations for tables, on any file system that Spark supports."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(root).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return the path as a percent-encoded URI, for readers other than Spark."""
        return self._locate(name).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def create(self) -> None:
        self._file_system.mkdirs(self._path_class(self.path))

    def matches(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, in order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last result of `matches`, if any, without fetching the rest from the JVM."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._locate(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def promote(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, failing if the target exists."""
        if self.exists(name):
            raise FileExistsError(f"Another writer has created {self.path_of(name)}.")
        if not self._file_system.rename(self._locate(staging_name), self._locate(name)):
            raise OSError(f"Could not rename {staging_name} to {name} in {self.path}.")

    def _glob(self, pattern: str):
        return self._file_system.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str):
        return self._path_class(self.path_of(name))
