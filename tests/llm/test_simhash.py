import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clickledger.llm import queries
from clickledger.llm.simhash import (
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicates,
)
from clickledger.llm.tiles import UnionFind
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    components,
    make_df,
    ascii_lower,
    split_words,
)


def simhash(text, shingle_words=3):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = [
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force(fingerprints, max_bits):
    distinct = {bits for _, bits in fingerprints}
    edges = (
        (a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= max_bits
    )
    roots = components(distinct, edges)
    min_id_by_root = {}
    for doc_id, bits in sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    ):
        min_id_by_root[roots[bits]] = doc_id
    return [
        (doc_id, bits, min_id_by_root.get(roots[bits])) for doc_id, bits in fingerprints
    ]


def expected_rows(rows):
    grouped = brute_force([(doc_id, simhash(text)) for doc_id, text in rows], 2)
    return [(doc_id, f"{bits:016x}", component) for doc_id, bits, component in grouped]


def test_edge_case_documents(odd_documents):
    assert_rows(find_near_duplicates(odd_documents), expected_rows(EDGE_CASE_ROWS))
    expected_fingerprints = [
        (doc_id, signed(simhash(text, 5))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        compute_fingerprints(odd_documents, shingle_words=5), expected_fingerprints
    )


@pytest.mark.parametrize(
    ("max_bits", "tile_rows"), [(0, 1024), (1, 1024), (2, 4), (3, 1024)]
)
def test_fingerprint_grouping_matches_brute_force(spark, max_bits, tile_rows):
    """Cover chains with Hamming distances around the threshold, a dense cluster, and a heavily duplicated value."""
    rng, fingerprints = random.Random(max_bits), [
        0,
        2**64 - 1,
        2**63,
        0b01,
        0b10,
        0b0110_0000,
    ]
    for _ in range(20):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            bits_to_flip = rng.sample(range(rng.choice([0, 56]), 64), rng.randint(1, 4))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in bits_to_flip)
            )
    fingerprints += [fingerprints[-1] ^ rng.getrandbits(9) for _ in range(60)] + [
        fingerprints[7]
    ] * 120
    df = make_df(
        spark, enumerate(map(signed, fingerprints)), "doc_id BIGINT, bits BIGINT"
    )
    grouped = group_fingerprints(df, max_bits, tile_rows).select(
        "doc_id", "component_id"
    )
    expected = brute_force(list(enumerate(fingerprints)), max_bits)
    assert_rows(grouped, [(doc_id, component) for doc_id, _, component in expected])


def test_union_find_computes_connected_components():
    edges = np.random.default_rng(0).integers(0, 300, (200, 2))
    union_find = UnionFind(300)
    for batch in np.split(edges, 4):
        union_find.link(*batch.T)
    assert dict(enumerate(union_find.roots)) == components(range(300), edges)


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()


def test_query_matches_brute_force(spark, corpus):
    expected = expected_rows(corpus.documents().select("doc_id", "text").collect())
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_rows(queries.simhash_components(spark, corpus.folder), expected)
