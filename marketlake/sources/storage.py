"""File and directory operations that Spark's readers and writers lack, for any Hadoop file system."""

import re
import uuid

from pyspark.sql import SparkSession

# Non-data files: checksums, write completion markers and object store directory markers.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_BUILT|_READY|_PUBLISHED|\..*\.crc|.*_\$folder\$"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. Intended for a few directories, not a whole layer."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def find_first_visible_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the name of the first entry found that Spark does not treat as hidden, without listing the rest."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def get_file_count_and_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def require_replaceable(spark: SparkSession, path: str, prefix: str = "part-") -> None:
    """Raise if ``path`` contains anything other than previous output, whose names start with ``prefix``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith((prefix, "_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )


def get_no_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that disable local ``.crc`` sidecar files, since Parquet has its own checksums.

    The result is empty if the cluster configures its own local file system implementation.
    """
    if spark._jsc.hadoopConfiguration().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


class WorkFolder:
    """A uniquely named working directory owned by this run. The library deletes nothing else directly."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._spark = spark
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def move_out(self, name: str, target_path: str) -> None:
        """Move the entry ``name`` to ``target_path``, which must not already exist."""
        source, target = (
            _get_fs_and_path(self._spark, path)[1]
            for path in (f"{self.path}/{name}", target_path)
        )
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"{self.path}/{name} could not be moved to {target_path}")

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
