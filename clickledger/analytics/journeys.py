"""Customer journey reports based on transitions between consecutive events in a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import is_type, sum_if, sum_columns
from clickledger.operators.counting import filter_not_null
from clickledger.operators.graphs import iterate_linear
from clickledger.operators.journeys import link_session_steps, build_step_transitions
from clickledger.schema import PURCHASE, SHOP_TYPES, VIEW
from clickledger.session import materialize


def rank_products(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each viewed product's PageRank and `moves_in` over the product transition graph.

    Dangling nodes (products with no outgoing transitions) distribute their score evenly to all
    products. A virtual node tracks their total, which avoids a separate aggregation per iteration.
    """
    source, target = F.col("source"), F.col("target")
    steps = link_session_steps(
        filter_not_null(events, "product_id").filter(is_type(VIEW)), "product_id"
    )
    previous_product = F.nullif(F.col("previous"), F.col("step"))
    incoming_counts = materialize(
        steps.groupBy(
            previous_product.alias("source"), F.col("step").alias("target")
        ).count()
    )
    transitions = filter_not_null(incoming_counts, "source")
    outgoing_counts = transitions.groupBy(source.alias("node")).agg(
        F.sum("count").alias("moves_out")
    )
    products = materialize(
        incoming_counts.groupBy(target.alias("node"))
        .agg(sum_if(source.isNotNull(), "count").alias("moves_in"))
        .join(outgoing_counts, "node", "left")
    )
    num_products, num_dangling = products.agg(
        F.count("*"), F.count_if(F.isnull("moves_out"))
    ).first()
    uniform_weight = 1 / max(num_products, 1)

    virtual_node = F.lit(_find_unused_id(products))
    transition_edges = transitions.join(products, source == F.col("node")).select(
        source, target, (damping * F.col("count") / F.col("moves_out")).alias("weight")
    )
    edges_from_virtual = products.select(
        virtual_node, "node", F.lit(damping * uniform_weight)
    ).toDF(*transition_edges.columns)
    edges_to_products = transition_edges.unionByName(edges_from_virtual)
    # Every contribution to a dangling node is also added to the virtual node.
    edges_to_virtual = (
        edges_to_products.join(
            products.filter(F.isnull("moves_out")), target == F.col("node")
        )
        .groupBy(source, virtual_node.alias("target"))
        .agg(*sum_columns("weight"))
    )
    # A node's initial score is the fraction of all products that it represents.
    initial_scores = products.select(
        "node", F.lit(uniform_weight).alias("value")
    ).union(
        events.sparkSession.range(1).select(
            virtual_node, F.lit(num_dangling * uniform_weight)
        )
    )
    nodes = initial_scores.withColumn("constant", (1 - damping) * F.col("value"))
    scores = iterate_linear(
        nodes, edges_to_products.unionByName(edges_to_virtual), iterations
    )
    return products.join(scores, "node").select(
        F.col("node").alias("product_id"), "moves_in", F.col("value").alias("score")
    )


def _find_unused_id(nodes: DataFrame) -> int:
    """Return the largest signed 64-bit integer that is not in the `node` column."""
    candidate_id = 2**63 - 1
    while not nodes.filter(F.col("node") == candidate_id).isEmpty():
        candidate_id -= 1
    return candidate_id


def compute_purchase_probability(events: DataFrame, max_steps: int = 20) -> DataFrame:
    """Return the purchase probability within `max_steps` of a view or cart addition, per category.

    Sessions are modeled as a Markov chain over (event type, category) states, with purchase and
    session exit as absorbing states.
    """
    event_types = F.lit(list(SHOP_TYPES))
    purchase_stage = SHOP_TYPES.index(PURCHASE) + 1
    state = F.struct(
        F.array_position(event_types, F.col("event_type")).alias("stage"), "category_id"
    )
    steps = link_session_steps(
        filter_not_null(events, "category_id").filter(is_type(*SHOP_TYPES)), state
    )
    transitions = materialize(
        build_step_transitions(steps)
        .groupBy("source", "target")
        .agg(*sum_columns("moves"))
    )

    transient_states = (
        transitions.filter(F.col("target.stage") != purchase_stage)
        .groupBy(F.col("target").alias("source"))
        .agg(F.sum("moves").alias("event_count"))
    )
    transition_probs = transitions.join(transient_states, "source").select(
        "source", "target", (F.col("moves") / F.col("event_count")).alias("weight")
    )
    target_is_purchase = F.col("target.stage") == purchase_stage
    direct_purchase_probs = (
        transition_probs.filter(target_is_purchase)
        .groupBy("source")
        .agg(F.sum("weight").alias("constant"))
    )
    states = materialize(
        transient_states.join(direct_purchase_probs, "source", "left")
        .fillna(0.0, ["constant"])
        .withColumnRenamed("source", "node")
    )
    # Reverse the edges because a state's value is computed from its successors.
    reversed_edges = transition_probs.filter(~target_is_purchase).toDF(
        "target", "source", "weight"
    )
    purchase_probs = iterate_linear(
        states.withColumn("value", F.lit(0.0)), reversed_edges, max_steps
    )
    return states.join(purchase_probs, "node").select(
        F.element_at(event_types, F.col("node.stage").cast("int")).alias("event_type"),
        "node.category_id",
        "event_count",
        F.col("value").alias("purchase_probability"),
    )
