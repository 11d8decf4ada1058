"""Path operations backed by the same Hadoop FileSystem that Spark uses for each path."""

from functools import cache

from pyspark.sql import SparkSession

# No file system allows this character in a path.
SEPARATOR = "\0"


class Folder:
    """A directory on local disk, HDFS or an object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path, self._paths_of, self._wrap = _get_java_functions(
            spark.sparkContext._jvm
        )
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(self.path).getFileSystem(hadoop_conf)

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, as required by the catalog."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._to_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.isFile(self._to_path(self.path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._to_path(f"{self.path}/{relative_path}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step has finished."""
        self._files.createNewFile(self._to_path(f"{self.path}/{name}"))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries matching a glob pattern."""
        return [parts[-1] for parts in self._split_paths(pattern)]

    def parent_names(self, pattern: str) -> list[str]:
        """List the parent directory name of each entry matching a glob pattern."""
        return [parts[-2] for parts in self._split_paths(pattern)]

    def first_name(self, pattern: str) -> str | None:
        """Return the name of the first entry matching a glob pattern, or ``None``."""
        return next(iter(self.names(pattern)), None)

    def relative_paths(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return ["/".join(parts[-depth:]) for parts in self._split_paths(pattern)]

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files matching a glob pattern."""
        return sum(status.getLen() for status in self._glob(pattern))

    def total_size(self) -> int:
        """Return the total size in bytes of the path, including all subdirectories."""
        statuses = self._files.globStatus(self._to_path(self.path)) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def move_to(self, target: "Folder", relative_path: str) -> None:
        """Move a file or directory to the same relative path under ``target``.

        The destination must not exist and must be on the same file system. The move is atomic
        except on object stores.
        """
        source, destination = (
            self._to_path(f"{folder.path}/{relative_path}") for folder in (self, target)
        )
        target._files.mkdirs(destination.getParent())
        if not self._files.rename(source, destination):
            raise OSError(
                f"{self.path}/{relative_path} could not be moved to {target.path}."
            )

    def _glob(self, pattern: str):
        return self._files.globStatus(self._to_path(f"{self.path}/{pattern}")) or []

    def _split_paths(self, pattern: str) -> list[list[str]]:
        """Split matching paths into parts. Fetching one string avoids a Py4J call per path."""
        if not (statuses := self._glob(pattern)):
            return []
        joined_paths = self._wrap(self._paths_of(statuses)).mkString(SEPARATOR)
        return [path.split("/") for path in joined_paths.split(SEPARATOR)]


@cache
def _get_java_functions(jvm) -> tuple:
    hadoop = jvm.org.apache.hadoop.fs
    return (
        hadoop.Path,
        hadoop.FileUtil.stat2Paths,
        jvm.scala.collection.mutable.ArraySeq.make,
    )
