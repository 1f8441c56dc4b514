"""Basic file operations on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import SparkSession


class Location:
    """A file or folder path. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if this is not a file."""
        return (
            self._files.getFileStatus(self._path).getLen()
            if self._files.isFile(self._path)
            else None
        )

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def files(self) -> JavaObject:
        """Return a Java collection of this file's path, or of the paths of the files directly inside this folder."""
        jvm = self._spark._jvm
        hadoop = jvm.org.apache.hadoop
        guava = jvm.com.google.common
        listing = hadoop.util.functional.RemoteIterators.toList(
            self._files.listFiles(self._path, False)
        )
        statuses = guava.collect.Iterables.toArray(
            listing, get_java_class(hadoop.fs.FileStatus)
        )
        paths = jvm.scala.Predef.genericWrapArray(
            hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        paths = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(paths)
        return guava.collect.Collections2.transform(
            paths, guava.base.Functions.toStringFunction()
        )

    def children(self) -> list[str]:
        """List the names directly inside this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, because fetching thousands of names one by one over Py4J would take seconds.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.qualified()}/")[1:]

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._path)

    def copy_to(self, path: str) -> None:
        """Copy this file to `path`, which must not exist yet."""
        target = Location(self._spark, path)
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            hadoop_conf,
        )

    def rename_to(self, path: str) -> None:
        """Rename this folder to `path`, which must not exist yet."""
        target = Location(self._spark, path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot commit {path}; is another writer using this table?"
            )


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if it does not exist. A table that was never written would otherwise read as empty."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    return path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path as a literal."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )
