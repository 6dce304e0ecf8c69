"""Persist a fitted model as a small Parquet table so that later crawls are scored with the same model."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from knotwork import files
from knotwork.llm.boosting import BoostedTrees
from knotwork.llm.classifier import SubwordModel


def load_or_train_model[Model: (BoostedTrees, SubwordModel)](
    spark: SparkSession,
    model_dir: str | None,
    model_class: type[Model],
    train_fn: Callable[[], Model],
) -> Model:
    """Load the model from `model_dir`, first training and atomically saving one if the directory is missing.

    If `model_dir` is None, train a model without saving it.
    """
    if model_dir is None:
        return train_fn()
    if not files.exists(spark, model_dir):
        weights = spark.createDataFrame(train_fn().table())
        files.publish_folder(
            spark, files.qualify_path(spark, model_dir), weights.write.parquet
        )
    return model_class.from_table(spark.read.parquet(model_dir).toArrow())
