"""Path operations on any file system that the session can access (HDFS, object stores, local)."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer options that enable the success marker for tables that rely on it, and disable it for the rest.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether ``table_path`` contains the success marker of a completed write."""
    return exists(spark, f"{table_path}/{SUCCESS_MARKER}")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(len(fs.globStatus(hadoop_path) or []))


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_partition_numbers(
    spark: SparkSession, base_dir: str, partition_key: str, complete: bool = True
) -> list[int]:
    """Return the values N of the partition directories ``base_dir/partition_key=N`` in ascending order.

    Partitions without a success marker are skipped unless ``complete`` is false.
    """
    fs, pattern = resolve_hadoop_path(
        spark, f"{base_dir}/{partition_key}=*/{SUCCESS_MARKER if complete else ''}"
    )
    matches = [status.getPath() for status in fs.globStatus(pattern) or []]
    partition_dirs = [match.getParent() for match in matches] if complete else matches
    return sorted(
        int(partition_dir.getName().removeprefix(f"{partition_key}="))
        for partition_dir in partition_dirs
    )


def rename_if_absent(spark: SparkSession, staging_dir: str, target_dir: str) -> bool:
    """Rename ``staging_dir`` to ``target_dir`` unless the target exists; return whether it was renamed."""
    fs, destination = resolve_hadoop_path(spark, target_dir)
    if fs.exists(destination):
        return False
    fs.mkdirs(destination.getParent())
    if not fs.rename(resolve_hadoop_path(spark, staging_dir)[1], destination):
        raise OSError(f"could not move {staging_dir} to {target_dir}")
    return True


class VersionRetention:
    """Retains the two latest versions written by this run, since a reader may still be using the previous one."""

    KEPT = 2

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def add(self, path: str) -> None:
        """Register a fully written directory and delete registered versions beyond the retention limit."""
        self._paths = [
            *(existing for existing in self._paths if existing != path),
            path,
        ]
        while len(self._paths) > self.KEPT:
            fs, expired_path = resolve_hadoop_path(self._spark, self._paths.pop(0))
            fs.delete(expired_path, True)
