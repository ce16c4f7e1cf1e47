"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they work on any storage Spark can read.
"""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str, fs: JavaObject | None = None):
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = fs or self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}", self._system)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> Iterator[str]:
        """Lazily yield the directory's entry names, or nothing if it does not exist."""
        if self.exists():
            entries = self._system.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def sorted_names(self) -> list[str]:
        """Return the directory's sorted entry names, fetched from the JVM in bulk instead of one by one."""
        if not self.exists():
            return []
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        prefix = self._system.makeQualified(self._path).toString() + "/"
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(f",{listing}".split(f",{prefix}")[1:])

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_path, other_path = (
            location._system.makeQualified(location._path).toString() + "/"
            for location in (self, other)
        )
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def touch(self) -> None:
        self._system.create(self._path, True).close()

    def discard(self) -> None:
        """Recursively delete a directory that the caller created during this run."""
        self._system.delete(self._path, True)
