"""Helpers for marker files and small metadata files on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri}")

    def claim(self, purpose: str) -> None:
        """Reserve this folder for ``purpose``, or verify that its existing marker matches.

        Spark's overwrite mode is only used inside a claimed folder, so a mistyped path that points to
        unrelated files, or to a table with a different layout, is rejected rather than overwritten.
        """
        marker = self / "_purpose"
        if marker.exists():
            existing_purpose = marker.read_text()
            if existing_purpose != purpose:
                raise ValueError(f"{self.uri} holds {existing_purpose}, not {purpose}")
        elif set(self.names()) - {"_purpose.draft"}:
            raise ValueError(
                f"{self.uri} is not empty and was not made by this library"
            )
        else:
            marker.write_text(purpose)


class OwnedFolder(Location):
    """A new folder created by this instance, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)

    def remove(self, *, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the file named by ``first`` if given."""
        if first is not None:
            self._fs.delete((self / first)._path, False)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
