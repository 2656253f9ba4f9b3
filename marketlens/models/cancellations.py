"""Predict Cafe24 order cancellation risk from features available at order time."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, log1p, when

from marketlens.concurrency import run_concurrently
from marketlens.functions.text import spaces_to_null
from marketlens.reports.malls import ORDER_KEY, get_latest_records
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Warehouse

# Payment, cancellation and final amounts change after the order is placed, so exclude them to avoid target leakage.
_CATEGORICAL_COLUMNS = (
    "payment_method_name",
    "order_place_name",
    "order_from_mobile",
    "first_order",
)
_NUMERIC_COLUMNS = ("initial_order_amount", "quantity")
_FEATURE_COLUMNS = (*_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS, "guest", "amount_unknown")

# Feature hashing keeps the model size fixed regardless of cardinality and tolerates values unseen in training.
_NUM_HASHED_FEATURES = 1 << 12

# Fallback risk for every order when there is no training data.
_DEFAULT_RISK = 0.5


def build_order_features(orders: DataFrame) -> DataFrame:
    """Return one row per order with its date, features and `was_canceled` (null unless the flag is 'T' or 'F')."""
    return get_latest_records(
        orders,
        "order_id",
        "order_date",
        "canceled",
        "member_id",
        *_CATEGORICAL_COLUMNS,
        *_NUMERIC_COLUMNS,
    ).select(
        *ORDER_KEY,
        "order_date",
        when(col("canceled").isin("T", "F"), col("canceled") == "T").alias(
            "was_canceled"
        ),
        *(coalesce(name, lit("")).alias(name) for name in _CATEGORICAL_COLUMNS),
        *(log1p(greatest(name, lit(0))).alias(name) for name in _NUMERIC_COLUMNS),
        spaces_to_null(col("member_id")).isNull().alias("guest"),
        col("initial_order_amount").isNull().alias("amount_unknown"),
    )


def _get_labelled_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("label", col("was_canceled").cast("double")).filter(
        "label IS NOT NULL"
    )


def train(features: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to the labelled orders, or return None if there are none."""
    labelled = _get_labelled_orders(features)
    if labelled.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(labelled))])


def score(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Predict each order's cancellation `risk`. Use `PipelineModel.load` to load a saved model."""
    risk = vector_to_array("probability")[1] if model else lit(_DEFAULT_RISK)
    return (model.transform(features) if model else features).select(
        *ORDER_KEY, "was_canceled", risk.alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted risk and the actual cancellation rate over the labelled orders."""
    labelled = _get_labelled_orders(predictions)
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("orders"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        avg("risk").alias("mean_risk"),
        avg("label").alias("cancelled_share"),
    )


def cancellation_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2023, 10, 1),
) -> DataFrame:
    """Train on Cafe24 orders before `cutoff` and predict the cancellation probability of orders on or after it.

    Also writes `cancellation_model`, for scoring new orders, and `cancellation_quality`.
    """
    warehouse = Warehouse(spark, output)
    with Scratch(spark) as scratch:
        features = scratch.keep(
            build_order_features(read_table(spark, source, "cafe24_orders"))
        )
        model = train(features.filter(col("order_date") < cutoff))

        def publish_scores() -> DataFrame:
            predictions = warehouse.publish(
                "cancellation_risk",
                score(model, features.filter(col("order_date") >= cutoff)),
            )
            warehouse.publish("cancellation_quality", quality(predictions))
            return predictions

        save_tasks = (
            [partial(warehouse.output("cancellation_model").publish, model.save)]
            if model
            else []
        )
        return run_concurrently(spark, [publish_scores, *save_tasks])[0]
