"""Utilities for any file system that Spark can access. Only metadata passes through the driver."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default a file stream silently ignores files over a week older than the latest one it has seen. Moving
# a file preserves its modification time, so every stream uses this option.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


def write_new_folder(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    """Write Parquet to a new path. No _SUCCESS marker is needed, as readers only get the path after the write."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).partitionBy(*partition_by).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: int
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a folder."""
    if HadoopPath(spark, path).is_file():
        # File streams require a folder or a glob, so use a glob that matches only this file.
        folder, _, filename = path.rpartition("/")
        path = f"{folder}/{{{filename}}}"
    return (
        spark.readStream.schema(schema)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **options)
        .parquet(path)
    )


class HadoopPath:
    """A file or folder accessed through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._spark = spark
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Sorted names of the folder's visible entries; none if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_once(self, text: str) -> bool:
        """Create the file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = HadoopPath(
            self._spark, f"{self._path.getParent()}/_pending-{uuid4().hex}"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._system.rename(temp_path, self._path):
            return True
        self._system.delete(temp_path, False)
        return False


class ManagedFolder(HadoopPath):
    """A uniquely named folder owned by the application, and therefore the only path type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
