"""Format conversations into training windows with a token budget and a loss mask."""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm import chat_template, tasks
from clickledger.llm.byte_pairs import BytePairs
from clickledger.llm.chat_template import ASSISTANT, BEGIN, SYSTEM
from clickledger.llm.tasks import Batches, Columns

_MAX_POSITION = (1 << 63) - 1
_TURNS_IN_MEMORY = 4096
_WINDOW_KEY_SCHEMA = "conv_id BIGINT, section BIGINT, part BIGINT"
_LOSS_MASK_SCHEMA = "repeated_turns INT, loss_spans ARRAY<STRUCT<start: INT, end: INT>>"
_WINDOW_SCHEMA = f"{_WINDOW_KEY_SCHEMA}, text STRING, n_tokens BIGINT, {_LOSS_MASK_SCHEMA}, over_budget BOOLEAN, is_whole BOOLEAN"
_DIGEST_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT, n_windows BIGINT"
)
_PARTIAL_DIGEST_SCHEMA = f"{_WINDOW_KEY_SCHEMA}, window STRUCT<text STRING, {_LOSS_MASK_SCHEMA}>, digest STRUCT<{_DIGEST_SCHEMA}>"


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens in a window and on the history repeated from earlier turns."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    position: int | None
    is_context: bool
    role: str
    escaped: str
    tokens: int


def format_conversations(
    conversations: DataFrame,
    tokenizer: BytePairs,
    budget: TokenBudget,
    section_bits: int = 10,
) -> DataFrame:
    """Return one row per training window, sequenced by `section` and `part` within a `conv_id`.

    Every turn is new in exactly one window. Later windows start with `repeated_turns` context
    turns: the conversation's first system turn and as much history as the budget allows.
    `loss_spans` are the code point ranges of new assistant turns in `text`, so each is trained on
    once. Turns are never truncated: if one does not fit alongside the system turn, its window is
    flagged `over_budget`. `is_whole` flags the window of a single-window conversation.

    Conversations are partitioned into sections of `2 ** section_bits` turn numbers, and a section
    boundary also ends a window. Turns are ordered by `turn`, nulls last, with ties broken by role
    and text. Duplicate rows count as separate turns, a null role or text is treated as empty, and
    a null `conv_id` is grouped like any other id.
    """
    if budget.history_turns > 1 << section_bits:
        raise ValueError("The history must not be longer than a section")
    broadcast_tokenizer = conversations.sparkSession.sparkContext.broadcast(tokenizer)

    def format_sections(batches: Batches) -> Iterator[Columns]:
        sections = groupby(
            _count_turn_tokens(broadcast_tokenizer.value, batches),
            attrgetter("conv_id", "section"),
        )
        windows = (
            window for _, turns in sections for window in _build_windows(turns, budget)
        )
        window_batches = tasks.batch_items(
            windows, lambda row: len(row["text"]), tasks.TEXT_BYTES_PER_BATCH
        )
        return map(tasks.as_columns, window_batches)

    section_turns = _add_context_turns(
        conversations, budget.history_turns, section_bits
    )
    section_turns = section_turns.repartition(
        "conv_id", "section"
    ).sortWithinPartitions("conv_id", "section", "position", "role", "text")
    return tasks.map_partitions(section_turns, format_sections, _WINDOW_SCHEMA)


def plan_windows(
    token_counts: Sequence[int],
    start: int,
    system_index: int | None,
    budget: TokenBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, beginning at turn `start`."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        retained = (
            [system_index] if system_index is not None and system_index < start else []
        )
        available_tokens = (
            budget.tokens - 1 - sum(token_counts[turn] for turn in retained)
        )
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - token_counts[start])
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - budget.history_turns,
            *(turn + 1 for turn in retained),
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*retained, *range(history_start, start)], range(start, end)
        start = end


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute per-conversation digests to audit against the source.

    `turns_sha256` covers the role and text of each new turn, each followed by a line feed.
    `loss_sha256` and `loss_chars` cover the unescaped text selected by the loss mask.

    Windows may arrive in any order. Single-window conversations are hashed map-side, so only the
    text of multi-window conversations is shuffled. Hashing is sequential, so one task streams all
    windows of such a conversation, keeping only a few in memory at a time.
    """

    def finalize_digests(batches: Batches) -> Iterator[Columns]:
        return map(
            tasks.as_columns,
            batched(_digest_remaining_conversations(batches), _TURNS_IN_MEMORY),
        )

    partial_digests = tasks.map_texts(
        windows, _digest_single_window_conversations, _PARTIAL_DIGEST_SCHEMA
    )
    sorted_partials = partial_digests.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return tasks.map_partitions(
        sorted_partials.select("conv_id", "window", "digest"),
        finalize_digests,
        _DIGEST_SCHEMA,
    )


def _add_context_turns(
    conversations: DataFrame, history_turns: int, section_bits: int
) -> DataFrame:
    """Return each section's turns plus copies of the earlier turns its first window may repeat.

    A section has context rows if and only if its conversation spans multiple sections. If such a
    section has no system turn to retain, it gets a placeholder row with a null `position`.
    """
    position = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_POSITION))
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.shiftright(position, section_bits).alias("section"),
        position.alias("position"),
        tasks.sanitized_text("role"),
        tasks.sanitized_text("text"),
    )
    section_size = 1 << section_bits
    is_system = F.col("role") == SYSTEM
    history = turns.filter(
        ~is_system
        & (F.pmod("position", F.lit(section_size)) >= section_size - history_turns)
    )
    history = history.withColumn("section", F.col("section") + 1)

    first_turn = F.min(F.struct("section", "position", "role", "text")).alias("first")
    first_system_turns = (
        turns.filter(is_system).groupBy(F.col("conv_id").alias("owner")).agg(first_turn)
    )
    sections = turns.select("conv_id", "section").distinct()
    multi_section_conversations = (
        sections.groupBy(F.col("conv_id").alias("owner"))
        .count()
        .filter(F.col("count") > 1)
    )
    system_context = (
        sections.join(
            multi_section_conversations, F.expr("conv_id <=> owner"), "left_semi"
        )
        .join(
            first_system_turns,
            F.expr("conv_id <=> owner AND section > first.section"),
            "left",
        )
        .select("conv_id", "section", "first.position", "first.role", "first.text")
        .fillna("")
    )

    context = history.unionByName(system_context).withColumn("is_context", F.lit(True))
    return turns.withColumn("is_context", F.lit(False)).unionByName(context)


def _count_turn_tokens(tokenizer: BytePairs, batches: Batches) -> Iterator[_Turn]:
    for batch in tasks.rebatch_by_size(batches):
        columns = batch.to_pydict()
        escaped = list(map(chat_template.escape, columns["text"]))
        lengths = tokenizer.encode(pa.array(escaped, pa.large_string())).value_lengths()
        token_counts = lengths.to_numpy() + list(
            map(chat_template.marker_tokens, columns["role"])
        )
        keys = itemgetter("conv_id", "section", "position", "is_context", "role")(
            columns
        )
        yield from map(_Turn, *keys, escaped, token_counts.tolist())


def _build_windows(section: Iterator[_Turn], budget: TokenBudget) -> Iterator[dict]:
    first_turn = next(section)
    turns = (turn for turn in chain([first_turn], section) if turn.position is not None)
    for window, next_window in pairwise(chain(_split_section(turns, budget), [None])):
        is_whole = (
            not first_turn.is_context and window["part"] == 0 and next_window is None
        )
        yield window | {"is_whole": is_whole}


def _split_section(section: Iterable[_Turn], budget: TokenBudget) -> Iterator[dict]:
    carryover, part = [], 0
    # A section only exceeds one batch when many turns share a turn number.
    for batch in batched(section, _TURNS_IN_MEMORY):
        turns = [*carryover, *batch]
        start = len(carryover) + sum(turn.is_context for turn in batch)
        system_index = next(
            (i for i, turn in enumerate(turns) if turn.role == SYSTEM), None
        )
        for repeated_indices, new_indices in plan_windows(
            [turn.tokens for turn in turns], start, system_index, budget
        ):
            yield _render_window(
                [turns[i] for i in (*repeated_indices, *new_indices)],
                len(repeated_indices),
                part,
                budget,
            )
            part += 1
        history_start = len(turns) - budget.history_turns
        carryover = [
            turn
            for i, turn in enumerate(turns)
            if i == system_index or i >= history_start
        ]


def _render_window(
    turns: list[_Turn], repeated_turns: int, part: int, budget: TokenBudget
) -> dict:
    fragments = [BEGIN]
    loss_spans = []
    length = len(BEGIN)
    for i, turn in enumerate(turns):
        opening, closing = chat_template.get_role_markers(turn.role)
        start = length + len(opening)
        if turn.role == ASSISTANT and i >= repeated_turns:
            loss_spans.append({"start": start, "end": start + len(turn.escaped)})
        fragments += [opening, turn.escaped, closing]
        length = start + len(turn.escaped) + len(closing)
    n_tokens = 1 + sum(turn.tokens for turn in turns)
    return {
        "conv_id": turns[-1].conv_id,
        "section": turns[-1].section,
        "part": part,
        "text": "".join(fragments),
        "n_tokens": n_tokens,
        "repeated_turns": repeated_turns,
        "loss_spans": loss_spans,
        "over_budget": n_tokens > budget.tokens,
    }


def _digest_single_window_conversations(batch: pa.RecordBatch) -> Columns:
    """Return each window's key with its `digest` if `is_whole`, or the `window` itself if not."""
    rows = batch.select(["conv_id", "section", "part"]).to_pylist()
    windows = batch.select(["text", "repeated_turns", "loss_spans"]).to_pylist()
    for row, window, is_whole in zip(
        rows, windows, batch["is_whole"].to_pylist(), strict=True
    ):
        row["window"] = None if is_whole else window
        row["digest"] = (
            _digest_conversation(row["conv_id"], [window]) if is_whole else None
        )
    return tasks.as_columns(rows)


def _digest_remaining_conversations(batches: Batches) -> Iterator[dict]:
    groups = groupby(tasks.as_tuples(batches), lambda row: (row[0], row[1] is None))
    for (conv_id, has_digest), rows in groups:
        if has_digest:
            yield from (digest for _, _, digest in rows)
        else:
            yield _digest_conversation(conv_id, (window for _, window, _ in rows))


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for text, repeated_turns, loss_spans in map(
        itemgetter("text", "repeated_turns", "loss_spans"), windows
    ):
        for role, turn_text in chat_template.parse_turns(text)[repeated_turns:]:
            turns_hash.update(f"{role}\n{turn_text}\n".encode())
            counts["n_turns"] += 1
        for span in loss_spans:
            loss_text = chat_template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
