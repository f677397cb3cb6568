"""Streaming file source for landing directories."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import Table


@dataclass(frozen=True)
class Landing:
    """A ``path`` for incoming Parquet files and the checkpoint location of its single consumer."""

    path: str
    checkpoint: str
    max_files_per_batch: int | None = None

    def drain(
        self,
        spark: SparkSession,
        table: Table,
        process_batch: Callable[[DataFrame], object],
    ) -> None:
        """Run ``process_batch`` on all unprocessed files in micro-batches, oldest first, and block until done."""
        # By default, Spark ignores files modified more than a week before the newest file it has seen.
        reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        (
            reader.parquet(self.path)
            .writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
