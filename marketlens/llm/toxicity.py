"""Toxicity classification by FTRL-Proximal logistic regression over hashed word n-grams and skip-grams.

One insult makes a text toxic regardless of its length, so features are binary, and skip-grams match phrases with one
or two words inserted. A strong L1 penalty keeps the model sparse and cheap to broadcast.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.corpus import Fold, read_corpus
from marketlens.llm.ftrl import (
    FeatureConfig,
    LinearModel,
    TrainingConfig,
    classify,
    fit_linear_model,
)

THRESHOLD = 0.5
HOLDOUT_FOLD = Fold(remainder=0, folds=5)

FEATURE_CONFIG = FeatureConfig(patterns=((0,), (0, 1), (0, 2), (0, 3)))
TRAINING_CONFIG = TrainingConfig(
    alpha=0.3, beta=1.0, l1=6.0, l2=0.1, epochs=6, scale_power=2.0
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    training: TrainingConfig = TRAINING_CONFIG,
    **columns: str
) -> LinearModel:
    """Fit a toxicity classifier, where label 1 means toxic. See `fit_linear_model` for edge cases."""
    return fit_linear_model(
        docs, labels, label_column, FEATURE_CONFIG, training, **columns
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity and flag the documents held out from training."""
    docs = read_corpus(spark, source, "documents")
    model = fit_toxicity_model(
        docs, read_corpus(spark, source, "labels").filter(~HOLDOUT_FOLD.holds())
    )
    return classify(docs, model, THRESHOLD).select(
        "doc_id", HOLDOUT_FOLD.holds().alias("held_out"), "score", "predicted"
    )
