"""Score toxicity by comparing language models trained on toxic and non-toxic text."""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.llm.corpus import stratified_sample
from parcelloom.llm.kneser_ney import ClassModels, fit_class_models
from parcelloom.llm.words import split_words
from parcelloom.llm.workers import map_texts
from parcelloom.workspace import materialize

THRESHOLD = 0.5


def _log_likelihood_margin(models: ClassModels, text: str) -> Column:
    """Return the toxic minus non-toxic log-likelihood per word, or null for text with no words."""
    models_bc = SparkSession.active().sparkContext.broadcast(models)

    def compute_margins(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        non_toxic_ll, toxic_ll = models_bc.value.log_likelihoods(words)
        return pa.array(toxic_ll - non_toxic_ll, mask=words.counts == 0)

    return map_texts(compute_margins, "double", text)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a logistic calibration from their margin to a probability."""

    models: ClassModels
    slope: float
    intercept: float

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        odds_against = F.exp(
            -(self.slope * _log_likelihood_margin(self.models, text) + self.intercept)
        )
        return F.coalesce(1 / (1 + odds_against), F.lit(0.0))


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the Platt scaling slope and intercept, using smoothed targets to keep them finite."""
    pos_weight = weights @ labels
    neg_weight = weights @ (1 - labels)
    targets = np.where(
        labels, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ params))
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (weights * (targets - probs))
        )
        next_params = min(
            (params + newton_step / 2**i for i in range(10)), key=log_loss
        )
        if log_loss(next_params) > log_loss(params) - 1e-9:
            return params.tolist()
        params = next_params


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_class: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most `rows_per_class` documents per class.

    `labels` marks documents by `key` with 1 for toxic and 0 for non-toxic; see `stratified_sample`
    for null and duplicate handling. If either class has no words to train on, a warning is issued
    and the model scores every text as 0.
    """
    examples = materialize(
        stratified_sample(docs, labels, label, rows_per_class, key=key, text=text)
    )
    models = fit_class_models(examples)
    margins = examples.select(
        _log_likelihood_margin(models, "text").alias("margin"), "label", "weight"
    )
    columns = [column.to_numpy() for column in margins.dropna().toArrow().columns]
    if len(np.unique(columns[1])) < 2:
        warnings.warn(
            "no toxic or no ordinary examples: every text scores 0", stacklevel=2
        )
        return ToxicityModel(models, 0.0, -np.inf)
    # A fixed summation order makes the calibration deterministic across runs.
    order = np.lexsort(columns)
    return ToxicityModel(
        models, *_fit_platt_scaling(*(column[order] for column in columns))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` column. It depends only on the text, so duplicates score the same."""
    return docs.withColumn("score", model.score(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Null and empty texts are kept."""
    return docs.filter(model.score(text) < threshold)
