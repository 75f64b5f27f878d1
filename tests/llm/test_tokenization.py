import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.byte_pairs import SPLIT_PATTERN, BytePairs, get_tokenizer_path
from clickledger.llm.tokenization import decode_documents, encode_documents
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_df, generate_prose

TRICKY_TEXTS = st.lists(
    st.text(" '\n\t\u00a0\u2003\x1csrelvé日1.😀", max_size=30), min_size=1
)


def library_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    encoding = library_encoding(queries.RANKS_FILE)
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(texts=TRICKY_TEXTS)
def test_batch_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_alternate_vocabulary_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = EDGE_CASE_TEXTS[1:]
    ids = BytePairs.from_ranks(get_tokenizer_path(name)).encode(pa.array(texts))
    assert ids.to_pylist() == library_encoding(name).encode_ordinary_batch(texts)


def test_edge_case_rows_round_trip_exactly(odd_documents, vocabulary, expected_ids):
    decoded_df = decode_documents(
        encode_documents(odd_documents, vocabulary), vocabulary
    )
    assert_rows(
        decoded_df,
        [
            (doc_id, expected_ids(text), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(1, 1), (7, 2), (64, 16)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    # Character runs longer than a chunk produce overlaps with no shared token boundary.
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        generate_prose(2, 200),
        "y" * 300 + " " * 200 + "z",
        "'ll're'''s" * 30,
    ]
    encoded_df = encode_documents(
        make_df(spark, enumerate(texts)), vocabulary, chunk_chars, overlap
    )
    assert_rows(encoded_df, enumerate(map(expected_ids, texts)))


def test_decoding_preserves_partial_utf8_sequences(spark, vocabulary, expected_ids):
    first_id, *remaining_ids = expected_ids("😀")
    encoded_df = make_df(
        spark,
        [(1, [first_id]), (2, remaining_ids), (3, None)],
        "doc_id INT, ids ARRAY<INT>",
    )
    parts = [
        row.decoded
        for row in sorted(decode_documents(encoded_df, vocabulary).collect())
    ]
    assert b"".join(parts) == "😀".encode() and all(parts[:2]) and parts[2] == b""


def test_invalid_bytes_are_read_as_replacement_characters(
    spark, vocabulary, expected_ids
):
    corrupted_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_rows(
        encode_documents(corrupted_df, vocabulary), [(1, expected_ids("a\ufffdb"))]
    )


def test_rejects_unknown_ids_and_unsupported_models(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[60_000]]))
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairs.from_json(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert decode_documents(
        encode_documents(no_documents, vocabulary), vocabulary
    ).isEmpty()


def test_round_trip_query_hashes_every_document(spark, corpus, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text)

    expected = [
        build_expected_row(row.doc_id, row.text) for row in corpus.documents().collect()
    ]
    assert_rows(queries.token_round_trip(spark, corpus.folder), expected)
