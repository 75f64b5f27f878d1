import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from clickledger.llm import queries
from clickledger.llm.byte_pairs import BytePairs, get_tokenizer_path
from clickledger.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_df

LENGTH_SCHEMA = "doc_id BIGINT, length BIGINT, piece INT"


@pytest.fixture(scope="module")
def model():
    return BytePairs.from_json(get_tokenizer_path(queries.MODEL_FILE))


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.MODEL_FILE))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            piece = token_ids[max(0, end - capacity) : end]
            yield doc_id, piece_index, end - len(piece), len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def checked_sequence_lengths(packed, capacity):
    """Return the sequence lengths, asserting that there are no gaps, overlaps or overflows."""
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    lengths = random.Random(0).choices(range(1, 101), k=500)
    bins, offsets, _ = best_fit(lengths, 100)
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, bins, offsets, strict=True):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= 100), default=0
        )
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length


def test_edge_case_documents_round_trip_through_sequences(odd_documents, model):
    packed = pack_pieces(
        tokenize_and_split(odd_documents, model, 0, capacity=41), capacity=41
    )
    assert_rows(
        packed.drop("sequence_id", "offset"), expected_pieces(EDGE_CASE_ROWS, 41)
    )
    sequences = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    assert sorted(checked_sequence_lengths(pieces, 41)) == sorted(
        len(tokens) // 4 for tokens in sequences.values()
    )
    assert all(
        sequences[row.sequence_id].startswith(row.tokens, 4 * row.offset)
        for row in pieces
    )


def test_splits_only_documents_over_capacity(spark, model):
    documents = make_df(
        spark, [(num_words, " the" * num_words) for num_words in (7, 8, 15)]
    )
    pieces = tokenize_and_split(documents, model, 0, capacity=8).drop("tokens")
    assert_rows(
        pieces, [(7, 0, 0, 8), (8, 0, 0, 1), (8, 1, 1, 8), (15, 0, 0, 8), (15, 1, 8, 8)]
    )


def test_tree_merge_combines_underfull_leaf_bins(spark):
    # Each of the 32 leaf tasks fills only about a tenth of one bin.
    pieces = make_df(spark, [(n, 1 + n % 3) for n in range(2048)], LENGTH_SCHEMA)
    packed = pack_pieces(pieces, capacity=1200, items_per_task=64, fan_in=4).collect()
    assert len(packed) == 2048 and len(checked_sequence_lengths(packed, 1200)) <= 5


def test_emits_all_unmergeable_bins(spark):
    pieces = make_df(spark, [(n, 60) for n in range(300)], LENGTH_SCHEMA)
    packed = pack_pieces(pieces, capacity=100, items_per_task=32, fan_in=4)
    assert checked_sequence_lengths(packed.collect(), 100) == [60] * 300


def test_sequences_are_independent_of_partitioning(spark):
    pieces = make_df(spark, [(n, 1 + n * 7 % 40) for n in range(400)], LENGTH_SCHEMA)
    baseline = pack_pieces(pieces, capacity=64, items_per_task=100)
    repartitioned = pack_pieces(pieces.repartition(5), capacity=64, items_per_task=100)
    assert_rows(baseline, repartitioned.collect())


def test_empty_input_and_invalid_lengths(spark, no_documents, model):
    assert pack_pieces(tokenize_and_split(no_documents, model, 0)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(spark, [(1, None), (2, 0), (3, 9), (4, 8)], LENGTH_SCHEMA),
            capacity=8,
        )


def test_query_sequence_count_is_near_lower_bound(spark, corpus):
    result = queries.packed_pieces(spark, corpus.folder)
    expected = expected_pieces(
        corpus.documents().select("doc_id", "text").collect(), 2048
    )
    digests = [(*piece, zlib.crc32(tokens)) for *piece, tokens in expected]
    assert_rows(result.drop("sequence_id", "offset"), digests)
    lengths = checked_sequence_lengths(result.collect(), 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)
