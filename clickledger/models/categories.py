"""Infer each product's top-level category from co-occurrence with labeled products.

A product's contexts are its sessions, brands and price bands. The other labeled products in each
context provide evidence, which is combined as in naive Bayes. A product's own label is excluded
from every count (leave-one-out), so labeled products can be used for evaluation without leakage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import usable_price
from clickledger.functions.text import null_if_empty, top_category
from clickledger.operators.counting import filter_not_null
from clickledger.operators.skew import skew_safe_join
from clickledger.session import materialize

# Pseudo-count per context type: the number of products needed to outweigh the category prior.
SMOOTHING = {"session": 1.0, "brand": 5.0, "price": 20.0}
_PRICE_BANDS_PER_DOUBLING = 2


def infer_categories(events: DataFrame) -> DataFrame:
    """Return each product's `known_category` (null if unlabeled) and `predicted_category`."""
    events = filter_not_null(events, "product_id")
    products = materialize(get_known_categories(events))
    category_sizes = materialize(
        _count_by_category(products).withColumnRenamed("products", "category_size")
    )
    contexts = materialize(
        skew_safe_join(_build_product_contexts(events), products, ["product_id"])
    )
    context_counts = materialize(
        skew_safe_join(
            _count_by_category(contexts, "context"), category_sizes, ["category"]
        )
    )

    self_count = F.col("known_category").eqNullSafe(F.col("category")).cast("int")
    labeled_count = category_sizes.agg(F.sum("category_size")).scalar()
    other_labeled_count = labeled_count - F.isnotnull("known_category").cast("int")
    prior = (F.col("category_size") - self_count + 1) / (other_labeled_count + 1)
    scores = (
        skew_safe_join(contexts, context_counts, ["context"])
        .filter(F.col("products") > self_count)
        .select(
            "product_id",
            "category",
            F.log(prior).alias("prior"),
            F.log1p(
                (F.col("products") - self_count) / (F.col("smoothing") * prior)
            ).alias("evidence"),
        )
        .groupBy("product_id", "category")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
    )
    predictions = scores.groupBy("product_id").agg(
        _argmax_category("score").alias("inferred")
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "known_category",
        F.coalesce("inferred", _fallback_category(category_sizes)).alias(
            "predicted_category"
        ),
    )


def get_known_categories(events: DataFrame) -> DataFrame:
    """Return each product's most frequent top-level category, or null. Ties break by name."""
    return (
        events.groupBy("product_id", top_category().alias("category"))
        .count()
        .groupBy("product_id")
        .agg(_argmax_category("count").alias("known_category"))
    )


def _build_product_contexts(events: DataFrame) -> DataFrame:
    """Return each product's contexts as 64-bit hashes, which are cheap to shuffle and join."""
    context_values = {
        "session": null_if_empty("user_session"),
        "brand": null_if_empty("brand"),
        "price": F.floor(F.log2(usable_price()) * _PRICE_BANDS_PER_DOUBLING),
    }
    context_structs = [
        F.struct(
            F.when(value.isNotNull(), F.xxhash64(F.lit(context_type), value)).alias(
                "context"
            ),
            F.lit(SMOOTHING[context_type]).alias("smoothing"),
        )
        for context_type, value in context_values.items()
    ]
    return filter_not_null(
        events.select("product_id", F.inline(F.array(*context_structs))), "context"
    ).distinct()


def _count_by_category(products: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_not_null(products, "known_category")
        .groupBy(*keys, F.col("known_category").alias("category"))
        .agg(F.count("*").alias("products"))
    )


def _argmax_category(score_column: str) -> Column:
    """Aggregate to the highest-scoring non-null `category`, breaking ties by name."""
    # Round so that floating-point summation order does not decide ties.
    sort_key = F.struct(-F.round(score_column, 9), "category")
    return F.min(F.when(F.col("category").isNotNull(), sort_key))["category"]


def _fallback_category(category_sizes: DataFrame) -> Column:
    """Return the largest category (leave-one-out), for products with no labeled neighbors."""
    top_categories = category_sizes.orderBy(F.desc("category_size"), "category").head(2)
    if not top_categories:
        return F.lit(None).cast("string")
    candidates = [
        F.struct(
            (F.col("known_category").eqNullSafe(category).cast("long") - size).alias(
                "behind"
            ),
            F.lit(category).alias("category"),
        )
        for category, size in top_categories
    ]
    return F.array_min(F.array(*candidates))["category"]
