"""Operators that model sessions as ordered sequences of steps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column
from clickledger.functions.text import is_non_empty
from clickledger.functions.times import MINUTE_MS
from clickledger.operators.counting import filter_timed_events
from clickledger.operators.ordered import with_previous
from clickledger.operators.skew import HOT_KEY_ROWS, split_hot_keys, skew_safe_join
from clickledger.session import materialize

_BLOCK_MS = 5 * MINUTE_MS


def with_session_start(
    events: DataFrame, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add each session's earliest `time_ms` as `start_ms`. Drop events with no session or time."""
    session_events = events.filter(is_non_empty("user_session"))
    regular_events, hot_events = split_hot_keys(
        session_events, "user_session", hot_key_threshold
    )
    start_ms = F.min("time_ms")
    with_start = filter_timed_events(regular_events).withColumn(
        "start_ms", start_ms.over(Window.partitionBy("user_session"))
    )
    if hot_events is None:
        return with_start
    hot_starts = materialize(
        filter_timed_events(hot_events)
        .groupBy("user_session")
        .agg(start_ms.alias("start_ms"))
    )
    return with_start.unionByName(
        skew_safe_join(filter_timed_events(hot_events), hot_starts, ["user_session"])
    )


def link_session_steps(
    events: DataFrame, step: ColumnOrName, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Order each session by time, then by the non-null `step` value, and add the previous step.

    Each output row has `user_session`, `time_ms`, `step`, the number of identical events it
    represents (`repeats`), and the `previous` step, which is null at the start of a session.

    Regular sessions need one shuffle. Sessions over `hot_key_threshold` events are pre-aggregated
    and split into blocks, which costs two more shuffles but distributes them across tasks.
    """

    def select_steps(df: DataFrame) -> DataFrame:
        return filter_timed_events(df).select(
            "user_session", "time_ms", as_column(step).alias("step")
        )

    session_events = events.filter(is_non_empty("user_session"))
    regular_events, hot_events = split_hot_keys(
        session_events, "user_session", hot_key_threshold
    )
    linked = _link_in_single_window(select_steps(regular_events))
    return (
        linked
        if hot_events is None
        else linked.unionByName(_link_in_blocks(select_steps(hot_events)))
    )


def _link_in_single_window(steps: DataFrame) -> DataFrame:
    session_window = Window.partitionBy("user_session").orderBy("time_ms", "step")
    return steps.withColumns(
        {
            "repeats": F.lit(1).cast("long"),
            "previous": F.lag("step").over(session_window),
        }
    )


def _link_in_blocks(steps: DataFrame) -> DataFrame:
    return with_previous(
        steps.groupBy(*steps.columns).agg(F.count("*").alias("repeats")),
        "previous",
        "step",
        keys=["user_session"],
        position="time_ms",
        then_by=["step"],
        block_length=_BLOCK_MS,
    )


def build_step_transitions(steps: DataFrame) -> DataFrame:
    """Convert `link_session_steps` output to `source` -> `target` transitions, counted in `moves`.

    Each event is one transition: a step is entered once from the previous step, and each repeat
    is a self-transition. The source is null for the first event of a session.
    """
    incoming_transitions = F.array(
        F.struct(
            F.col("previous").alias("source"), F.lit(1).cast("long").alias("moves")
        ),
        F.struct(F.col("step").alias("source"), (F.col("repeats") - 1).alias("moves")),
    )
    transitions = steps.select(
        "user_session", F.inline(incoming_transitions), F.col("step").alias("target")
    )
    return transitions.filter(F.col("moves") > 0)
