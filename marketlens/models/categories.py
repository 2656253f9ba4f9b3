"""Suggest a Cafe24 product's mid-level category from its name, using all sellers' category assignments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    regexp_replace,
    struct,
)

from marketlens.functions.text import character_ngrams, fold, has_text
from marketlens.operators.joins import skew_join
from marketlens.reports.malls import CATEGORY_KEY, get_latest_records
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Warehouse

# Pseudocount added to each n-gram's total count to down-weight rare n-grams.
_SMOOTHING_COUNT = 3

# Exponent applied to each n-gram's smoothed precision, so one predictive n-gram outweighs many ambiguous ones.
_WEIGHT_EXPONENT = 6


def get_named_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return products that have a name, with the normalised `name` and the assigned `filed_category`."""
    category_lookup = get_latest_records(
        categories, "category_no", "mid_category"
    ).withColumnRenamed("mid_category", "filed_category")
    joined = skew_join(
        products.filter(has_text("product_name")),
        category_lookup,
        CATEGORY_KEY,
        "left",
        spread_by=["row_id"],
    )
    return joined.select(
        "row_id",
        "user_id",
        "product_name",
        "filed_category",
        "created_date",
        fold(col("product_name")).alias("name"),
    )


def _explode_name_ngrams(products: DataFrame) -> DataFrame:
    """Explode each name into character bigrams and trigrams, which are robust to missing spaces in Korean names.

    Every name also gets an empty n-gram, which acts as a prior for the most frequent category.
    """
    padded = concat(lit(" "), regexp_replace("name", r"[^\p{L}\p{Nd}]+", " "), lit(" "))
    ngrams = concat(lit([""]), character_ngrams(padded, 2), character_ngrams(padded, 3))
    return products.withColumn("clue", explode(ngrams))


def _select_top_category(votes: DataFrame, group_col: str) -> DataFrame:
    """Return each group's highest-weighted category, its weight and the group total. Ties break by category name."""
    category_weights = votes.groupBy(group_col, "category").agg(
        F.sum("weight").alias("weight")
    )
    return category_weights.groupBy(group_col).agg(
        min_by("category", struct(-col("weight"), "category")).alias("category"),
        F.max("weight").alias("weight"),
        F.sum("weight").alias("total"),
    )


def train(labelled_products: DataFrame) -> DataFrame:
    """Build the model as a table of each n-gram (`clue`), its most frequent category and a confidence weight.

    Sellers define their own category names, so a dense n-gram by category matrix would grow without bound.
    """
    occurrences = _explode_name_ngrams(labelled_products).select(
        "clue", col("filed_category").alias("category"), lit(1).alias("weight")
    )
    top_categories = _select_top_category(occurrences, "clue")
    weight = F.pow(col("weight") / (col("total") + _SMOOTHING_COUNT), _WEIGHT_EXPONENT)
    # Use integer weights so that scores do not depend on summation order.
    return top_categories.select("clue", "category", ceil(weight * 1e9).alias("weight"))


def suggest_categories(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add `suggested_category` by weighted vote over each name's n-grams. It is null only if the model is empty."""
    votes = skew_join(
        _explode_name_ngrams(products.select("name").distinct()), model, ["clue"]
    )
    predictions = _select_top_category(votes, "name").select(
        "name", col("category").alias("suggested_category")
    )
    return skew_join(products, predictions, ["name"], "left", spread_by=["row_id"])


def category_suggestion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on categorised Cafe24 products created before `cutoff` and suggest a mid-level category for the rest.

    Writes `category_model`, the suggestions, and `category_accuracy` over suggestions for already categorised products.
    """
    warehouse = Warehouse(spark, output)
    products = read_table(spark, source, "cafe24_products")
    categories = read_table(spark, source, "cafe24_categories")
    is_training_row = col("filed_category").isNotNull() & coalesce(
        col("created_date") < cutoff, lit(False)
    )
    with Scratch(spark) as scratch:
        named_products = scratch.keep(get_named_products(products, categories))
        model = warehouse.publish(
            "category_model", train(named_products.filter(is_training_row))
        )
        suggestions = suggest_categories(
            model, named_products.filter(~is_training_row)
        ).drop("name", "created_date")
        suggestions = warehouse.publish("category_suggestions", suggestions)
    is_correct = (col("filed_category") == col("suggested_category")).cast("int")
    accuracy = suggestions.agg(
        count("filed_category").alias("tested"), avg(is_correct).alias("accuracy")
    )
    warehouse.publish("category_accuracy", accuracy)
    return suggestions
