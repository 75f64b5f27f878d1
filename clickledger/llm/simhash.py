"""SimHash near-duplicate detection using a grid range join over per-segment bit counts.

Each fingerprint maps to a grid point whose coordinates are the popcounts of its segments. Flipping
one bit changes one coordinate by 1, so the Manhattan distance between two points never exceeds the
Hamming distance between their fingerprints. A range join on the points therefore finds every
matching pair, and an exact Hamming distance check removes the false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm import ragged, tasks, tiles
from clickledger.llm.tasks import Batches, Columns
from clickledger.operators.graphs import connected_components
from clickledger.operators.skew import skew_safe_join
from clickledger.session import materialize

HASH_SEED = 42

# Two-bit segments give the sparsest grid: two random fingerprints collide with probability 2^-45.
_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_SHINGLES_PER_STEP = 1 << 16
_ROWS_PER_UNION_FIND = 200_000


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash of each text as `bits`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words is
    joined by spaces and hashed with XXH64; a shorter text is a single shingle. A bit is set if more
    than half of the hashes set it. Null or blank text has the fingerprint 0.
    """

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "bits": _simhash_batch(batch["text"], shingle_words),
        }

    return tasks.map_texts(
        tasks.select_texts(documents), hash_batch, "doc_id BIGINT, bits BIGINT"
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return `doc_id`, its hex `fingerprint`, and `component_id`, the component's minimum ID.

    Documents are connected if their fingerprints differ in at most `max_bits` bits. All texts with
    no words share a component. Each input row yields one output row, including duplicates. Rows
    with a null `doc_id` are matched as usual; `component_id` is null only if every ID in the
    component is null.
    """
    grouped = group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_bits
    )
    hex_bits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return grouped.select("doc_id", hex_bits.alias("fingerprint"), "component_id")


def group_fingerprints(
    hashes: DataFrame, max_bits: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `bits`) rows. Only distinct fingerprints are searched."""
    hashes = materialize(hashes.select("doc_id", "bits"))
    distinct = materialize(
        hashes.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_spanning_edges(distinct.select("bits"), max_bits, tile_rows)
    roots = connected_components(edges).toDF("bits", "root")
    with_root = distinct.join(roots, "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    with_root = materialize(with_root)
    min_ids = materialize(
        with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = skew_safe_join(with_root, min_ids, ["root"]).select(
        "bits", "component_id"
    )
    return skew_safe_join(hashes, materialize(components), ["bits"])


def _find_spanning_edges(
    distinct: DataFrame, max_bits: int, tile_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full match graph.

    Any two points within range have a grid cell within half the range of both. Each point is
    therefore replicated to all cells in that radius (about 49 for a range of 2), and only cells
    with more than one fingerprint are searched.
    """
    bits = F.col("bits")
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    popcounts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = F.array(popcounts)
    for step in range((max_bits + 1) // 2):
        cells = F.flatten(F.transform(cells, _cell_neighborhood))
        cells = F.array_distinct(cells) if step else cells
    cell_size = F.count("*").over(Window.partitionBy("cell"))
    candidates = (
        distinct.select("bits", F.explode(cells).alias("cell"))
        .withColumn("visitors", cell_size)
        .filter(F.col("visitors") > 1)
    )
    tiled = tiles.replicate_to_tile_pairs(
        candidates, ["cell"], "bits", F.col("visitors"), tile_rows
    )
    verify = partial(_verify_candidates, max_bits)
    return tasks.map_partitions(
        tiled.select("meeting", "bits"), verify, "a BIGINT, b BIGINT"
    )


def _cell_neighborhood(cell: Column) -> Column:
    """Return a cell and its neighbors. A cell packs 32 two-bit coordinates, each from 0 to 2."""

    def get_neighbor(segment: int, mask: int) -> Column:
        count = F.shiftrightunsigned(cell, 2 * segment).bitwiseAND(3)
        # XOR with 1 swaps the counts 0 and 1; XOR with 3 swaps 1 and 2.
        neighbor = cell.bitwiseXOR(F.shiftleft(F.lit(mask).cast("long"), 2 * segment))
        return F.when(count != 3 - mask, neighbor)

    neighbors = [
        get_neighbor(segment, mask) for segment in range(_SEGMENTS) for mask in (1, 3)
    ]
    return F.array_compact(F.array(cell, *neighbors))


def _verify_candidates(max_bits: int, batches: Batches) -> Iterator[Columns]:
    """Check Hamming distances in each tile pair; yield a spanning forest per batch of pairs."""
    tile_pairs = (
        batch["bits"].to_numpy() for batch in tasks.rebatch_by_key(batches, "meeting")
    )
    for group in tasks.batch_items(tile_pairs, len, _ROWS_PER_UNION_FIND):
        bits = np.concatenate(group).view(np.uint64)
        distinct, node_ids = np.unique(bits, return_inverse=True)
        forest = tiles.UnionFind(len(distinct))
        offsets = ragged.lengths_to_offsets([len(tile_pair) for tile_pair in group])
        ends = offsets[ragged.segment_ids(offsets) + 1]
        rows = np.arange(len(bits))
        for gap in range(1, np.diff(offsets).max()):
            rows = rows[rows + gap < ends[rows]]
            matched = rows[np.bitwise_count(bits[rows] ^ bits[rows + gap]) <= max_bits]
            forest.link(node_ids[matched], node_ids[matched + gap])
        is_child = forest.roots != np.arange(len(distinct))
        signed = distinct.view(np.int64)
        yield {"a": signed[is_child], "b": signed[forest.roots[is_child]]}


def _simhash_batch(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = ragged.split_words(pc.ascii_lower(texts))
    # Append a space to each word so that every shingle is a slice of a single buffer.
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, starts = ragged.flatten_bytes(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    buffer = data.tobytes()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = ragged.concat_ranges(words.offsets[:-1], shingle_counts)
    row_ids = ragged.segment_ids(ragged.lengths_to_offsets(shingle_counts))

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(first_words), _SHINGLES_PER_STEP):
        first = first_words[i : i + _SHINGLES_PER_STEP]
        rows = row_ids[i : i + _SHINGLES_PER_STEP]
        ends = starts[first + widths[rows]] - 1
        spans = zip(starts[first].tolist(), ends.tolist(), strict=True)
        hashes = [
            xxhash.xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans
        ]
        hashes = np.array(hashes, np.uint64)
        text_ids, offsets = np.unique(rows, return_index=True)
        for bit in range(64):
            bit_counts[text_ids, bit] += np.add.reduceat(
                hashes >> bit & 1, offsets
            ).view(np.int64)
    is_set = 2 * bit_counts > shingle_counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
