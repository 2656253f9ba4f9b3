"""Text quality classification by logistic regression over hashed word n-grams.

Quality depends on the bulk of a text, so features are weighted by relative frequency. Runs of punctuation also count
as words, and consecutive repeats of a word become a shared marker, so keyword stuffing looks the same for any word.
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
from marketlens.llm.words import DIGIT, LETTER, SYMBOL

THRESHOLD = 0.7
HOLDOUT_FOLD = Fold(remainder=2, folds=4)

FEATURE_CONFIG = FeatureConfig(
    patterns=((0,), (0, 1)),
    kinds=(LETTER, DIGIT, SYMBOL),
    frequency_power=0.5,
    mark_repeats=True,
)
TRAINING_CONFIG = TrainingConfig(alpha=2.0, beta=1.0, l1=0.01, l2=0.01, epochs=4)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: TrainingConfig = TRAINING_CONFIG,
    **columns: str
) -> LinearModel:
    """Fit a quality classifier, where label 1 means high quality. See `fit_linear_model` for edge cases."""
    return fit_linear_model(
        docs, labels, label_column, FEATURE_CONFIG, training, **columns
    )


def drop_low_quality(
    docs: DataFrame,
    model: LinearModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least the threshold, preserving all input columns regardless of their names.

    Each row is scored on its own full text, with null treated as empty, so duplicate rows are all kept or all dropped.
    """
    return docs.filter(model.score(text_column) >= threshold)


def corpus_quality_model(spark: SparkSession, source: str) -> LinearModel:
    """Fit a quality model on a source's labels, excluding the holdout fold."""
    labels = read_corpus(spark, source, "labels").filter(~HOLDOUT_FOLD.holds())
    return fit_quality_model(read_corpus(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality and flag the documents held out from training."""
    scored = classify(
        read_corpus(spark, source, "documents"),
        corpus_quality_model(spark, source),
        THRESHOLD,
    )
    return scored.select(
        "doc_id", HOLDOUT_FOLD.holds().alias("held_out"), "score", "predicted"
    )
