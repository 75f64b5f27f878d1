"""Product co-occurrence within sessions. All results are exact, for sessions of any length."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import is_type
from clickledger.functions.text import is_non_empty
from clickledger.operators.counting import filter_not_null
from clickledger.operators.fan_out import (
    count_cooccurrences,
    count_small_group_cooccurrences,
)
from clickledger.operators.ordered import top_k
from clickledger.operators.skew import split_hot_keys, skew_safe_join
from clickledger.schema import CART, PURCHASE, VIEW
from clickledger.session import materialize, shuffle_partitions

_HEADS_PER_SPLIT = 32
# Number of most viewed products whose pairs are counted under the less frequent product.
_POPULAR_PRODUCTS = 50_000


def get_session_products(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the distinct (session, product) pairs for the given event types."""
    filtered = filter_not_null(events, "product_id").filter(
        is_type(*event_types) & is_non_empty("user_session")
    )
    return materialize(filtered.select("user_session", "product_id").distinct())


def compute_purchase_pairs(events: DataFrame) -> DataFrame:
    """Return pairs of products purchased in the same session, with their `lift`."""
    baskets = get_session_products(events, PURCHASE)
    total_baskets = baskets.agg(F.count_distinct("user_session")).scalar()
    product_counts = materialize(baskets.groupBy("product_id").count())
    pairs = materialize(count_cooccurrences(baskets, "user_session", "product_id"))
    lift = (F.col("pair_baskets") / F.col("baskets_a")) * (
        total_baskets / F.col("baskets_b")
    )
    pairs = pairs.toDF("product_a", "product_b", "pair_baskets")
    return _join_both_sides(pairs, product_counts.toDF("product", "baskets")).select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def find_similar_products(
    events: DataFrame, k: int = 5, min_shared: int = 2, long_session: int = 1000
) -> DataFrame:
    """Return each product's top `k` neighbors by Jaccard similarity of their viewing sessions.

    Pairs are generated only for sessions of up to `long_session` products, which bounds the cost
    per view. Longer sessions are still fully counted, by `_add_long_session_pairs`.
    """
    views = get_session_products(events, VIEW)
    session_counts = materialize(
        views.groupBy("product_id")
        .agg(F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= min_shared)
    )
    popular = session_counts.orderBy(F.desc("sessions"), "product_id").limit(
        _POPULAR_PRODUCTS
    )
    short_views, long_views = split_hot_keys(views, "user_session", long_session)
    short_views = short_views.join(F.broadcast(popular), "product_id", "left")
    pairs = count_small_group_cooccurrences(
        short_views, "user_session", "product_id", "sessions"
    )
    if long_views is None:
        pairs = _symmetrize_pairs(pairs)
    else:
        pairs = materialize(pairs)
        long_views = materialize(long_views)
        pairs = _add_long_session_pairs(
            pairs, long_views, session_counts, k, min_shared
        )
    candidates = materialize(pairs.filter(F.col("shared") >= min_shared))
    return _top_k_similar(candidates, session_counts, k).select(
        F.col("item_a").alias("product_id"),
        "place",
        F.col("item_b").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        "similarity",
    )


def _join_both_sides(
    pairs: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `lookup` on its first column to each side of `pairs`, suffixing its columns _a and _b.

    Salted joins read `pairs` three times, so it should be materialized, as should `lookup`.
    """
    for side in "ab":
        columns = [f"{name}_{side}" for name in lookup.columns]
        pairs = skew_safe_join(pairs, lookup.toDF(*columns), columns[:1], how)
    return pairs


def _top_k_similar(pairs: DataFrame, session_counts: DataFrame, k: int) -> DataFrame:
    similarity = F.col("shared") / (
        F.col("sessions_a") + F.col("sessions_b") - F.col("shared")
    )
    scored = _join_both_sides(pairs, session_counts.toDF("item", "sessions"))
    order = [F.desc("similarity"), "item_b"]
    return top_k(scored.withColumn("similarity", similarity), ["item_a"], order, k)


def _add_long_session_pairs(
    short_pairs: DataFrame,
    long_views: DataFrame,
    session_counts: DataFrame,
    k: int,
    min_shared: int,
) -> DataFrame:
    """Add long-session co-occurrences to `short_pairs` without generating every product pair.

    Products in exactly the same long sessions form an equivalence class, and only classes are
    paired: a session that viewed the whole catalog yields one class, not a quadratic number of
    pairs. Long-session overlap is first added to the short pairs. This gives each product a
    similarity threshold, and class pairs that cannot meet it are pruned. Among products with equal
    overlap with a class, those in the fewest sessions are the most similar, so only `k` of them
    can appear in a product's results.
    """
    # Order-independent 128-bit hash of a set of sessions.
    signature = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "user_session")) for seed in (1, 2)]
    )
    products = materialize(
        long_views.groupBy("product_id")
        .agg(signature.alias("class"), F.count("*").alias("long_sessions"))
        .join(session_counts, "product_id")
    )
    classes = products.select(
        F.col("product_id").alias("item"), "class", "long_sessions"
    )
    class_views = skew_safe_join(long_views, products, ["product_id"]).select(
        "user_session", "class"
    )
    class_views = materialize(class_views.distinct())
    updated_pairs = _add_long_session_overlap(
        _join_both_sides(short_pairs, classes, "left"), class_views
    )
    updated_pairs = _symmetrize_pairs(
        materialize(updated_pairs.filter(F.col("shared") >= min_shared))
    )

    kth_neighbors = _top_k_similar(updated_pairs, session_counts, k).filter(
        F.col("place") == k
    )
    thresholds = kth_neighbors.select(F.col("item_a").alias("product_id"), "similarity")
    product_thresholds = products.join(thresholds, "product_id", "left").fillna(
        0, ["similarity"]
    )
    class_pairs = _find_candidate_class_pairs(
        product_thresholds, class_views, min_shared
    )

    rarest_first = ["sessions", "product_id"]
    rarest = top_k(products, ["class"], rarest_first, k + 1)
    candidates = class_pairs.join(
        rarest.withColumnRenamed("class", "class_b"), "class_b"
    )
    top_candidates = materialize(
        top_k(candidates, ["class_a", "overlap"], rarest_first, k + 1)
    )
    members = classes.select("item", F.col("class").alias("class_a"))
    long_pairs = (
        skew_safe_join(members, top_candidates, ["class_a"])
        .filter(F.col("item") != F.col("product_id"))
        .select("item", "product_id", "overlap")
    )
    all_pairs = updated_pairs.union(long_pairs)
    return all_pairs.groupBy("item_a", "item_b").agg(F.max("shared").alias("shared"))


def _add_long_session_overlap(pairs: DataFrame, class_views: DataFrame) -> DataFrame:
    """Add shared long sessions to each pair's count, joining from the class with fewer sessions."""
    sides = [
        F.expr(f"struct(long_sessions_{side} AS size, class_{side} AS id)")
        for side in "ab"
    ]
    keyed = pairs.withColumns(
        {"rarer": F.least(*sides).id, "commoner": F.greatest(*sides).id}
    )
    join_keys = ["rarer", "commoner"]
    probes = skew_safe_join(
        keyed.select(join_keys).distinct(),
        class_views.toDF("session", "rarer"),
        join_keys[:1],
    )
    matches = skew_safe_join(
        probes, class_views.toDF("session", "commoner"), ["session", "commoner"]
    )
    overlaps = materialize(matches.groupBy(join_keys).count())
    return skew_safe_join(keyed, overlaps, join_keys, "left").select(
        "item_a", "item_b", (F.col("shared") + F.zeroifnull("count")).alias("shared")
    )


def _find_candidate_class_pairs(
    product_thresholds: DataFrame, class_views: DataFrame, min_shared: int
) -> DataFrame:
    """Return the `overlap` of class pairs whose products could meet their `similarity` threshold.

    Two products share no more long sessions than either has, and their union is at least as large
    as either's session count. So min(long sessions) / max(sessions) is an upper bound on the
    similarity that a class pair can yield.
    """
    class_bounds = materialize(
        product_thresholds.filter(F.col("long_sessions") >= min_shared)
        .groupBy("class", "long_sessions")
        .agg(
            F.min("sessions").alias("sessions"), F.min("similarity").alias("similarity")
        )
    )

    def get_pair_fields(name: str) -> list[Column]:
        return [F.col(f"item_{side}.{name}") for side in "ab"]

    min_union_size = F.greatest(*get_pair_fields("sessions"))
    is_candidate = F.least(
        *get_pair_fields("long_sessions")
    ) / min_union_size >= F.least(*get_pair_fields("similarity"))
    session_classes = skew_safe_join(class_views, class_bounds, ["class"])
    session_classes = materialize(
        session_classes.select(
            "user_session", F.struct(class_bounds.columns).alias("limits")
        )
    )
    shared = F.col("shared")
    max_similarity = shared / (sum(get_pair_fields("sessions")) - shared)
    return (
        _symmetrize_pairs(
            count_cooccurrences(
                session_classes, "user_session", "limits", wanted=is_candidate
            )
        )
        .filter((shared >= min_shared) & (max_similarity >= F.col("item_a.similarity")))
        .select(*get_pair_fields("class"), shared)
        .toDF("class_a", "class_b", "overlap")
        .union(class_bounds.select("class", "class", "long_sessions"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))
    return pairs.select(
        F.inline(F.array(F.struct("item_a", "item_b"), swapped)), "shared"
    )


def find_frequent_itemsets(
    events: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Return frequent itemsets of two or more products carted or purchased in the same session.

    Itemsets grow by one product per pass. Within a basket, an itemset is extended only by products
    that formed frequent itemsets with the same `prefix`, so the candidates shrink quickly. MLlib's
    FP-growth is not used because a single very large basket makes it fail.
    """
    baskets = get_session_products(events, CART, PURCHASE)
    total_baskets = baskets.select("user_session").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    itemsets_by_size = []
    candidates = baskets.withColumn("prefix", F.lit([]).cast("array<bigint>"))
    while True:
        frequent = materialize(
            candidates.groupBy("prefix", "product_id")
            .agg(F.count("*").alias("basket_count"))
            .filter(F.col("basket_count") >= min_count)
        )
        itemsets_by_size.append(frequent)
        # A frequent itemset of size n requires n frequent subsets of size n - 1.
        if frequent.count() <= len(itemsets_by_size):
            break
        candidates = _extend_itemsets(
            skew_safe_join(candidates, frequent, ["prefix", "product_id"])
        )

    product_ids = F.sort_array(F.array_append("prefix", F.col("product_id")))
    return (
        reduce(DataFrame.union, itemsets_by_size)
        .withColumns({"product_ids": product_ids, "set_size": F.size(product_ids)})
        .select("product_ids", "set_size", "basket_count")
        .filter(F.col("set_size") > 1)
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Within a basket, extend each frequent itemset by its more frequent same-prefix siblings.

    Sibling lists contain only frequent products, so the minimum support bounds their length. A long
    list is first replicated across several tasks, each of which extends a subset of the itemsets.
    """
    num_partitions = shuffle_partitions(occurrences.sparkSession)
    siblings = F.sort_array(F.collect_list(F.struct("basket_count", "product_id")))[
        "product_id"
    ]
    num_heads = F.size("siblings") - 1
    sibling_lists = occurrences.groupBy("user_session", "prefix").agg(
        siblings.alias("siblings")
    )
    num_splits = F.least(
        F.ceil(num_heads / _HEADS_PER_SPLIT).cast("int"), F.lit(num_partitions)
    )
    return (
        materialize(sibling_lists.filter(num_heads > 0))
        .withColumn("share", F.explode(F.sequence(F.lit(1), num_splits)))
        .repartition(num_partitions, "user_session", "prefix", "share")
        .withColumn("head", F.explode(F.sequence("share", num_heads, num_splits)))
        .select(
            "user_session",
            F.array_append("prefix", F.element_at("siblings", F.col("head"))).alias(
                "prefix"
            ),
            F.slice("siblings", F.col("head") + 1, num_heads).alias("later"),
        )
        .select("user_session", "prefix", F.explode("later").alias("product_id"))
    )
