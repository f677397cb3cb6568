"""Helpers built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``. The catalog would resolve a relative path differently."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is missing, since a catalog table or stream would silently treat it as empty."""
    if not exists(spark, path):
        raise FileNotFoundError(path)


def list_names(spark: SparkSession, path: str, hidden: bool = False) -> list[str]:
    """Return the sorted names of a directory's visible entries, or only its hidden ones if ``hidden`` is set.

    A missing directory returns an empty list; other errors propagate.
    """
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(("_", ".")) == hidden)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not already exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this run for deletion when the application exits."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
