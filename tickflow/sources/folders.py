"""Thin wrappers around file system operations."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve the absolute path ``root`` to a PyArrow file system and base path, for use on executors."""
    filesystem, base_path = fs.FileSystem.from_uri(
        quote(root.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return filesystem, base_path.rstrip("/")


class Location:
    """A file or directory accessed with Spark's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, resolved against Spark's default file system and working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path).close()

    def remove(self) -> None:
        self._system.delete(self._path, True)
