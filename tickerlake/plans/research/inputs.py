"""Build the input features for research and forecasting queries from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.partitioning import bounded_task_count
from tickerlake.plans.research.features import export_features, feature_table
from tickerlake.plans.warehouse.bars import build_price_history
from tickerlake.schemas import COMPANY, PRICES
from tickerlake.session import new_scratch_path


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as a lazily evaluated DataFrame."""
    return feature_table(
        build_price_history(PRICES.read(spark, data_dir), COMPANY.read(spark, data_dir))
    )


def export_temp_feature_file(spark: SparkSession, data_dir: str) -> str:
    """Export the feature table to a scratch directory and return its path. Large datasets get one bucket per task."""
    path = new_scratch_path(spark, "features")
    bucket_count = bounded_task_count(spark, PRICES.read(spark, data_dir).count())
    export_features(feature_rows(spark, data_dir), path, bucket_count)
    return path
