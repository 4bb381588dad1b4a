"""Publish versioned models in Spark ML's standard persistence format.

Each version is written to a new ``version=N`` directory, so a model never changes while it is being
loaded. A version is considered published once it has a ``_SUCCESS`` marker.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from basketcast.sources import files


def publish_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> str:
    """Save the model as the next version and return its path for ``PipelineModel.load``."""
    version = (
        max(files.list_partition_numbers(spark, model_dir, "version"), default=0) + 1
    )
    path = files.child(model_dir, f"version={version}")
    model.write().session(spark).save(path)
    files.touch(spark, files.child(path, files.SUCCESS_MARKER))
    return path


def get_latest_model_path(spark: SparkSession, model_dir: str) -> str | None:
    """Return the path of the latest published version in ``model_dir``, if any."""
    version = files.get_last_complete_partition(spark, model_dir, "version")
    return None if version is None else files.child(model_dir, f"version={version}")
