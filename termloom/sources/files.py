"""Small-file access through the same Hadoop file systems that Spark reads tables from."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path, without URI encoding."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.path)


class OwnedFolder(Location):
    """A uniquely named directory that its creator can delete. Other locations cannot be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


def fingerprint(spark: SparkSession, paths: Sequence[str], **options) -> int | None:
    """Hash file metadata under ``paths`` to detect added or replaced files without opening them."""
    if not paths:
        return None
    files = spark.read.load(list(paths), "binaryFile", **options)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
