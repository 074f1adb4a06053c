"""Path utilities for the Hadoop file system that Spark is configured to use."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI for PyArrow, which does not use Spark's default file system."""
        return re.sub(
            r"^s3a:", "s3:", self._fs.makeQualified(self._path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [match.getPath().getName() for match in matches]

    def holds_data(self) -> bool:
        """Return whether this is a file, or a folder with an entry that Spark does not treat as hidden."""
        return self._fs.isFile(self._path) or bool(
            self._fs.globStatus(self._path.suffix("/[^_.]*"))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Move this folder with a single rename. Fails if another writer has already created ``target``."""
        self._fs.mkdirs(target._path.getParent())
        moved = not target.exists() and self._fs.rename(self._path, target._path)
        # If the target was created concurrently, Hadoop moves the folder *into* it and still reports success.
        if not moved or (target / self._path.getName()).exists():
            raise FileExistsError(
                f"could not publish {target.path}; is another writer running?"
            )


class ManagedFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of folder the library deletes.

    It is deleted on application exit, unless it has already been removed or moved.
    """

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self._fs.cancelDeleteOnExit(self._path)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
