"""Product recommendations based on each user's category affinity.

Every product belongs to two candidate pools (the `shelf` column): its category and the whole shop.
A user's affinity (`taste`) for a category is its share of their implicit ratings. A product's
popularity (`appeal`) is its share of the pool's user-product interactions. The score is affinity
times popularity, taking the higher of the two pools.

The ranking within a pool is the same for all users. If a user has seen n of its products, their
top k unseen ones are among its first n + k, so the exact top k needs no user-product cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_columns
from clickledger.functions.times import midnight_ms
from clickledger.operators.counting import filter_not_null, filter_timed_events
from clickledger.operators.fan_out import explode_range, estimate_task_count
from clickledger.operators.ordered import top_k, with_running_sum
from clickledger.operators.skew import split_hot_keys, skew_safe_join
from clickledger.schema import SHOP_TYPES
from clickledger.session import materialize

# Every user's affinity for the shop-wide pool, which backfills results with popular products.
GLOBAL_AFFINITY = 0.3
_TIE_SPREAD = 1024
# Rough estimate, used only to choose the number of tasks.
_CANDIDATES_PER_INTEREST = 4


def recommend(
    events: DataFrame,
    cutoff: date | None = None,
    places: int = 10,
    long_history: int = 256,
) -> DataFrame:
    """Return the top `places` products that each user did not interact with before `cutoff`.

    A user who has seen up to `long_history` products is processed in a single task. Longer
    histories are distributed across tasks, with the same result.
    """
    ratings = materialize(_compute_implicit_ratings(events, cutoff))
    products = materialize(
        ratings.groupBy("product_id").agg(
            F.count("*").alias("users"), F.max("category_id").alias("category_id")
        )
    )
    pools = materialize(_rank_shelf_products(products))
    short_histories, long_histories = split_hot_keys(
        ratings.drop("category_id"), "user_id", long_history
    )
    num_partitions = estimate_task_count(
        events.sparkSession, ratings.count() * _CANDIDATES_PER_INTEREST
    )
    ratings_by_user = skew_safe_join(
        short_histories, products, ["product_id"]
    ).repartition(num_partitions, "user_id")
    recommendations = _top_k_per_user(
        _score_short_history_candidates(ratings_by_user, pools, places, long_history),
        places,
    )
    if long_histories is None:
        return recommendations
    candidates = _score_long_history_candidates(
        materialize(long_histories), products, pools, places
    )
    return recommendations.union(_top_k_per_user(candidates, places))


def _top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` products, using each product's highest score across pools."""
    scored = candidates.groupBy("user_id", "product_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(
        scored, ["user_id"], [F.desc("score"), _tie_breaker(), "product_id"], k
    )
    return ranked.select("user_id", "place", "product_id", "score")


def _score_short_history_candidates(
    ratings: DataFrame, pools: DataFrame, k: int, max_history: int
) -> DataFrame:
    """Score unseen top-k candidates for users who have seen at most `max_history` products.

    These users need only the head of each pool, which is joined as a single row. Candidates are
    therefore generated within the user's partition and are never shuffled.
    """
    sorted_products = F.sort_array(
        F.collect_list(F.struct("rank", "product_id", "appeal"))
    )
    pool_heads = materialize(
        pools.filter(F.col("rank") <= max_history + k)
        .groupBy("shelf")
        .agg(
            sorted_products["product_id"].alias("offers"),
            sorted_products["appeal"].alias("appeals"),
        )
    )
    affinities = _user_affinities(
        ratings, F.sort_array(F.collect_list("product_id")).alias("known_ids")
    )
    depth = (F.col("known") + k).cast("int")
    score = F.col("taste") * F.get("appeals", "index")
    return (
        skew_safe_join(affinities, pool_heads, ["shelf"])
        .withColumns({name: F.slice(name, 1, depth) for name in ("offers", "appeals")})
        .withColumn("guaranteed", _score_lower_bound(F.get("appeals", depth - 1)))
        .select("*", F.posexplode("offers").alias("index", "product_id"))
        .filter(
            (score >= F.col("guaranteed"))
            & ~F.array_contains("known_ids", F.col("product_id"))
        )
        .select("user_id", "product_id", score.alias("score"))
    )


def _score_long_history_candidates(
    ratings: DataFrame, products: DataFrame, pools: DataFrame, k: int
) -> DataFrame:
    """Score unseen top-k candidates for users with long histories, at any depth in a pool."""
    affinities = materialize(
        _user_affinities(skew_safe_join(ratings, products, ["product_id"]))
    )
    max_ranks = affinities.withColumn("rank", F.col("known") + k)
    depths = skew_safe_join(max_ranks, pools, ["shelf", "rank"], "left").select(
        "user_id",
        "shelf",
        "taste",
        F.col("rank").alias("depth"),
        _score_lower_bound(F.col("appeal")).alias("guaranteed"),
    )
    ranks = explode_range(materialize(depths), "rank", F.lit(1), "depth")
    score = F.col("taste") * F.col("appeal")
    return (
        skew_safe_join(ranks, pools, ["shelf", "rank"])
        .filter(score >= F.col("guaranteed"))
        .select("user_id", "product_id", score.alias("score"))
        .join(ratings, ["user_id", "product_id"], "left_anti")
    )


def _score_lower_bound(popularity_at_depth: Column) -> Column:
    """Return a lower bound on the scores in a user's top k, for pruning candidates.

    A pool that reaches the required depth has at least k unseen products that score no lower than
    the product at that depth. For smaller pools, `popularity_at_depth` is null.
    """
    return F.zeroifnull(
        F.max(F.col("taste") * popularity_at_depth).over(Window.partitionBy("user_id"))
    )


def _compute_implicit_ratings(events: DataFrame, cutoff: date | None) -> DataFrame:
    """Rate each user-product pair by its furthest funnel stage: 1 view, 2 cart, 3 purchase."""
    shop_events = filter_timed_events(
        filter_not_null(events, "user_id", "product_id").filter(is_type(*SHOP_TYPES))
    )
    if cutoff:
        shop_events = shop_events.filter(F.col("time_ms") < midnight_ms(cutoff))
    funnel_stage = F.array_position(F.lit(list(SHOP_TYPES)), F.col("event_type"))
    return shop_events.groupBy("user_id", "product_id").agg(
        F.max(funnel_stage).alias("interest"), F.max("category_id").alias("category_id")
    )


def _explode_candidate_pools(df: DataFrame) -> DataFrame:
    category = F.coalesce(F.col("category_id").cast("string"), F.lit("none"))
    return df.withColumn("shelf", F.explode(F.array(category, F.lit("shop"))))


def _is_shop_wide() -> Column:
    return F.col("shelf") == "shop"


def _tie_breaker() -> Column:
    """Hash `product_id` to spread ties across ranking blocks, as most products have few users."""
    return F.pmod(F.xxhash64("product_id"), _TIE_SPREAD)


def _user_affinities(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute affinity (`taste`), seen count (`known`) and `aggregates` per user and pool."""
    user_total = F.max("interest").over(Window.partitionBy("user_id"))
    affinity = F.when(_is_shop_wide(), GLOBAL_AFFINITY).otherwise(
        F.col("interest") / user_total
    )
    return (
        _explode_candidate_pools(ratings)
        .groupBy("user_id", "shelf")
        .agg(*sum_columns("interest"), F.count("*").alias("known"), *aggregates)
        .withColumn("taste", affinity)
        .drop("interest")
    )


def _rank_shelf_products(products: DataFrame) -> DataFrame:
    """Return each pool's products with their `rank` and popularity (`appeal`)."""
    sort_key = _tie_breaker() - F.col("users") * _TIE_SPREAD
    pool_products = _explode_candidate_pools(products).withColumn("one", F.lit(1))
    ranked = with_running_sum(
        pool_products,
        "one",
        keys=["shelf"],
        position=sort_key,
        then_by=["product_id"],
        block_length=1,
    )
    totals = materialize(
        pool_products.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    )
    return skew_safe_join(ranked, totals, ["shelf"]).select(
        "shelf",
        F.col("running").alias("rank"),
        "product_id",
        (F.col("users") / F.col("shelf_users")).alias("appeal"),
    )
