"""Intermediate tables in shared storage. They truncate lineage, so losing an executor only reruns its active tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import new_scratch_path

# By default, Spark retains shuffle files until garbage collection and sends Arrow batches of up to 64 MB to Python.
_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# A single value can be several megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_table(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write a new Parquet table partitioned by ``partition_cols``, and clean up the job's shuffle files."""
    with _job_settings(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_cols).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage. The files are retained because the returned DataFrame reads from them."""
    return _read_back_parquet(df, new_scratch_path(df.sparkSession, "result"))


class Scratch:
    """A temporary directory for the intermediate tables of one operator run, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``. The result is only valid inside the ``with`` block."""
        self._tables += 1
        return _read_back_parquet(df, f"{self._folder}/{self._tables}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        scratch_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        scratch_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )


def _read_back_parquet(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _job_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _JOB_SETTINGS}
    try:
        for key, value in _JOB_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
