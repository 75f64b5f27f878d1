"""Hierarchical best-fit bin packing of tokenized documents into training sequences."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm import ragged, tasks
from clickledger.llm.byte_pairs import BytePairs
from clickledger.llm.tasks import Batches, Columns
from clickledger.operators.skew import materialize_lookup_table
from clickledger.session import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, tokens BINARY"
_PLACEMENT_SCHEMA = "node BIGINT, item BIGINT, bin BIGINT, offset BIGINT, filled BIGINT, passed_on BOOLEAN"
_TEXT_BYTES_PER_BATCH = 4 << 20
_ITEMS_IN_MEMORY = 1 << 18


def tokenize_and_split(
    documents: DataFrame,
    vocabulary: BytePairs,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, a zero-based `piece` index, `start`, `length` and `tokens` (a buffer of
    little-endian 32-bit IDs). The first piece holds the remainder, so all later pieces are full.

    Null or empty text produces a single piece containing `eos_id`. Each row is treated as a
    separate document, including duplicates and rows with a null `doc_id`.
    """
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        encoded = vocabulary_bc.value.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        row_ids = ragged.segment_ids(ragged.lengths_to_offsets(piece_counts))
        piece_ids = ragged.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = token_counts[row_ids] - (piece_counts[row_ids] - 1 - piece_ids) * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_ids),
            "piece": piece_ids,
            "start": end - length,
            "length": length,
            "tokens": ragged.binary_array(
                ids, ids.itemsize * ragged.lengths_to_offsets(length)
            ),
        }

    return tasks.map_texts(
        tasks.select_texts(documents), split_batch, _PIECE_SCHEMA, _TEXT_BYTES_PER_BATCH
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = 0.995,
    items_per_task: int = 32_768,
    fan_in: int = 32,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Pieces are hash-partitioned across the leaves of a tree, about `items_per_task` per leaf. Each
    node packs its items using best-fit decreasing. Bins that reach `fill_threshold` are finalized;
    the rest are forwarded to the parent, which packs the bins of `fan_in` children as items. To
    bound the parent's load, a node forwards only a limited number of its least-filled bins and
    finalizes the others as they are.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length
    raises ValueError. Other columns bypass the tree and are joined back afterwards. Ties are broken
    by a hash of `doc_id` and `piece`, so the sequences do not depend on input partitioning.
    """
    if fan_in < 2:
        raise ValueError("A node must merge at least two others")
    # Row IDs are stable once materialized, and they distinguish duplicate rows.
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"), F.struct("*").alias("piece")
    )
    materialized_df = materialize(indexed_df)
    length = F.col("piece.length")
    total, n_valid = materialized_df.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < total:
        raise ValueError(
            f"{total - n_valid} pieces are not 1 to {capacity} tokens long"
        )

    n_nodes = max(1, math.ceil(total / items_per_task))
    piece_hash = F.xxhash64(F.coalesce("piece.doc_id", "item"), "piece.piece")
    items = materialized_df.select(
        F.pmod(piece_hash, F.lit(n_nodes)).alias("node"),
        "item",
        length,
        piece_hash.alias("tie"),
    )
    levels = []
    while True:
        max_forwarded = max(1, items_per_task // fan_in) if n_nodes > 1 else 0
        pack_fn = partial(
            _pack_nodes, capacity, math.ceil(fill_threshold * capacity), max_forwarded
        )
        partitioned_df = items.repartition(n_nodes, "node")
        sorted_df = partitioned_df.sortWithinPartitions(
            "node", F.desc("length"), "tie"
        ).drop("tie")
        levels.append(
            materialize(tasks.map_partitions(sorted_df, pack_fn, _PLACEMENT_SCHEMA))
        )
        if n_nodes == 1:
            packed_df = materialized_df.join(
                materialize_lookup_table(_resolve_placements(levels)), "item"
            )
            return packed_df.select("piece.*", "sequence_id", "offset")
        items = _bins_as_items(levels[-1], fan_in)
        n_nodes = math.ceil(n_nodes / fan_in)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `tokens` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin that has enough free space.

    Returns each item's bin ID and offset, and each bin's token count.
    """
    bin_ids, offsets, bin_sizes = [], [], []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has exactly n tokens of free space
    )
    for length in lengths:
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, len(bin_sizes)
            bin_sizes.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_sizes[bin_id])
        bin_sizes[bin_id] += length
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bin_ids), np.array(offsets), np.array(bin_sizes)


def _pack_nodes(
    capacity: int, enough: int, most_passed: int, batches: Batches
) -> Iterator[Columns]:
    for node, node_rows in groupby(tasks.as_tuples(batches), itemgetter(0)):
        base_bin_id = node << 32
        # A node needs multiple batches only when a single row is heavily duplicated.
        for rows in batched(node_rows, _ITEMS_IN_MEMORY):
            nodes, items, lengths = map(list, zip(*rows, strict=True))
            bin_ids, offsets, bin_sizes = best_fit(lengths, capacity)
            is_forwarded = bin_sizes < enough
            is_forwarded[np.argsort(bin_sizes, kind="stable")[most_passed:]] = False
            yield {
                "node": nodes,
                "item": items,
                "bin": base_bin_id + bin_ids,
                "offset": offsets,
                "filled": bin_sizes[bin_ids],
                "passed_on": is_forwarded[bin_ids],
            }
            base_bin_id += len(bin_sizes)


def _bins_as_items(placements: DataFrame, fan_in: int) -> DataFrame:
    return placements.filter(F.col("passed_on") & (F.col("offset") == 0)).select(
        F.floor(F.col("node") / fan_in).alias("node"),
        F.col("bin").alias("item"),
        F.col("filled").alias("length"),
        F.col("bin").alias("tie"),
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve placements top-down: each item inherits its bin's sequence ID and base offset."""
    resolved_df = None
    for level, df in reversed(list(enumerate(levels))):
        sequence_id = F.col("bin") * len(levels) + level
        offset = F.col("offset")
        if resolved_df is not None:
            df = df.join(
                resolved_df.toDF("bin", "outer_sequence", "outer_offset"), "bin", "left"
            )
            sequence_id = F.coalesce("outer_sequence", sequence_id)
            offset += F.coalesce("outer_offset", F.lit(0))
        resolved_df = df.select(
            "item", sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    return resolved_df
