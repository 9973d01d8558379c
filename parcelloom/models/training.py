"""Helpers for fitting, saving and loading MLlib models."""

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.sources.storage import StoragePath

# Floating-point sums vary slightly with partitioning, so scores are rounded for reproducibility.
SCORE_DECIMALS = 6


def fit_or_load(
    pipeline: Pipeline, training_df: DataFrame, save_path: str, load_path: str | None
) -> PipelineModel | None:
    """Load the model at `load_path` if given; otherwise fit one and save it to `save_path`.

    Warns and returns None if a model must be fitted and the training data is empty.
    """
    if load_path:
        return PipelineModel.load(load_path)
    if training_df.isEmpty():
        message = "nothing to learn from: no model is saved, and all rows get a default"
        warnings.warn(message, stacklevel=3)
        return None
    model_dir = StoragePath(training_df.sparkSession, save_path)
    if (model_dir.is_file() or model_dir.glob("*")) and not (
        model_dir / "metadata"
    ).exists():
        raise FileExistsError(
            f"{model_dir} holds something other than an earlier model"
        )
    model = pipeline.fit(training_df)
    model.write().overwrite().save(save_path)
    return model


def build_classifier(feature_cols: Sequence[str]) -> Pipeline:
    """Build a lightly regularised logistic regression that predicts `label` from numeric features."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5),
        ]
    )


def with_probability(
    model: PipelineModel | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability as `output_col`, defaulting to 0.5 without a model."""
    if model is None:
        return df.withColumn(output_col, F.lit(0.5))
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def with_binary_label(df: DataFrame, target_col: str) -> DataFrame:
    """Add `label` from a boolean column, with binary metadata in case only one class is present."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return df.select(
        "*", F.col(target_col).cast("double").alias("label", metadata=label_metadata)
    )
