"""Helpers for small files and scratch folders on any Hadoop-compatible file system."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others from the JVM."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make(self, temporary: bool = False) -> None:
        """Create the folder. A temporary folder must not already exist and is deleted on application exit."""
        if temporary and self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        if temporary:
            self._system.deleteOnExit(self._location)

    def move(
        self, name: str, destination: "Folder", new_name: str | None = None
    ) -> None:
        """Move an entry to another folder on the same file system."""
        if not self._system.rename(
            self._child(name), destination._child(new_name or name)
        ):
            raise OSError(f"could not move {self.path}/{name} into {destination.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._location, name)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that all executors can access and return its path.

    The folder is created under ``spark.checkpoint.dir`` and deleted on application exit. Only local
    sessions may leave the checkpoint directory unset, in which case the system temp directory is used.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = Folder(spark, f"{base_dir.rstrip('/')}/playmeter-{uuid.uuid4().hex}")
    folder.make(temporary=True)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
