"""List paths and create marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def is_file(self, location: str) -> bool:
        """Return whether `location` exists and is a regular file."""
        path = self._path_type(location)
        return path.getFileSystem(self._configuration).isFile(path)

    def mark(self, location: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        path = self._path_type(location)
        path.getFileSystem(self._configuration).create(path, False).close()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths that match a glob pattern."""
        path = self._path_type(pattern)
        statuses = path.getFileSystem(self._configuration).globStatus(path)
        return sorted(status.getPath().getName() for status in statuses or [])
