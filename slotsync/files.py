"""Small-file utilities backed by the Hadoop FileSystem that Spark uses for a path."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Paths allocated by ``Folder.new_path`` in this process.
_OWNED_PATHS: set[str] = set()


def first_file_has(df: DataFrame, columns: Iterable[str]) -> bool:
    """Return whether the first Parquet file, if any, has all the columns. Runs no Spark job."""
    files = df._jdf.inputFiles()
    if not len(files):
        return True
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        hadoop_conf, path
    )
    return all(map(footer.getFileMetaData().getSchema().containsField, columns))


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(str(path))
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        if not self._fs.exists(self._root):
            raise FileNotFoundError(f"There is nothing at {self.path}")
        return self._fs.getContentSummary(self._root).getLength()

    def new_path(self) -> str:
        """Allocate a unique child path that ``remove_own`` can later delete."""
        path = f"{self.path}/{uuid4().hex}"
        _OWNED_PATHS.add(path)
        return path

    def remove_own(self, path: str) -> bool:
        """Delete a path only if ``new_path`` allocated it in this process. Return True if deleted."""
        if path not in _OWNED_PATHS:
            return False
        removed = self._fs.delete(self._hadoop_path(path), True)
        _OWNED_PATHS.discard(path)
        return removed

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} already exists")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TempFolder(Folder):
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)
