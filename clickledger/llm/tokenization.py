"""Byte-level BPE encoding, parallelized over overlapping chunks, and decoding."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm import tasks
from clickledger.llm.byte_pairs import BytePairs
from clickledger.llm.tasks import Batches, Columns

_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
_CHUNK_SCHEMA = (
    "doc_id BIGINT, digest STRING, chunk INT, text STRING, boundaries BINARY"
)
# Number of trailing pre-tokens in a chunk that may change depending on the text that follows.
_UNSTABLE_TAIL_LENGTH = 2
_PRETOKENS_PER_BATCH = 300_000


def encode_documents(
    documents: DataFrame,
    tokenizer: BytePairs,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Encode each document to token `ids`, identical to encoding its full text in one pass.

    Texts are split into chunks of `chunk_chars`, each extended by `overlap` characters of the next.
    Chunks are pre-tokenized in parallel and merged at matching boundaries, and the pre-tokens are
    then encoded. Texts that fit in a single chunk need no merging and skip the shuffle.

    Each input row produces one output row, including duplicates and rows with a null `doc_id`.
    Null or empty text produces empty `ids`. `chunk_chars` and `overlap` do not affect the result.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    texts = tasks.select_texts(documents)
    is_single_chunk = F.octet_length("text") <= chunk_chars

    def encode_unchunked(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": tokenizer_bc.value.encode(batch["text"]),
        }

    def pretokenize(batch: pa.RecordBatch) -> Columns:
        bitmaps = (
            _find_boundaries(tokenizer_bc.value.pattern, text)
            for text in batch["text"].to_pylist()
        )
        columns = {name: batch[name] for name in batch.column_names}
        return columns | {"boundaries": [bitmap.tobytes() for bitmap in bitmaps]}

    def encode_chunked(batches: Batches) -> Iterator[Columns]:
        return _encode_pretokenized(
            tokenizer_bc.value,
            _merge_partition_chunks(tokenizer_bc.value.pattern, batches, chunk_chars),
        )

    chunks = _split_into_chunks(texts.filter(~is_single_chunk), chunk_chars, overlap)
    pretokenized = tasks.map_texts(
        chunks.repartition("doc_id", "digest", "chunk"), pretokenize, _CHUNK_SCHEMA
    )
    sorted_chunks = pretokenized.repartition("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest", "chunk"
    )
    encoded_unchunked = tasks.map_texts(
        texts.filter(is_single_chunk), encode_unchunked, _ENCODED_SCHEMA
    )
    return encoded_unchunked.unionByName(
        tasks.map_partitions(sorted_chunks, encode_chunked, _ENCODED_SCHEMA)
    )


def decode_documents(encoded: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Return `doc_id`, `ids` and `decoded`, the concatenated raw bytes of the tokens.

    The result is binary because a slice of ids may end inside a multi-byte character. Null `ids`
    are treated as empty, and an out-of-vocabulary id fails the job.
    """
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in tasks.rebatch_by_size(batches, column="ids"):
            decoded = tokenizer_bc.value.decode(batch["ids"])
            yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    ids = F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    normalized = encoded.select(F.col("doc_id").cast("long"), ids)
    return tasks.map_partitions(
        normalized, decode, f"{_ENCODED_SCHEMA}, decoded BINARY"
    )


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks. `digest` distinguishes texts that share a `doc_id`."""
    # A single regex scans the text once; `substring` would rescan from the start for every chunk.
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), 0)
    split_texts = texts.select(
        "doc_id", F.sha2("text", 256).alias("digest"), parts.alias("parts")
    )

    def with_overlap(part: Column, index: Column) -> Column:
        return F.concat_ws("", part, F.left(F.get("parts", index + 1), F.lit(overlap)))

    chunks = F.transform("parts", with_overlap)
    return split_texts.select(
        "doc_id", "digest", F.posexplode(chunks).alias("chunk", "text")
    )


def _find_boundaries(pattern: regex.Pattern, chunk: str) -> np.ndarray:
    """Return a bitmap of offsets marking the chunk's start and the end of each stable pre-token."""
    lengths = np.fromiter(
        map(len, pattern.findall(chunk)[:-_UNSTABLE_TAIL_LENGTH]), np.int64
    )
    is_boundary = np.zeros(len(chunk) + 1, bool)
    is_boundary[0] = is_boundary[np.cumsum(lengths)] = True
    return np.packbits(is_boundary)


def _merge_partition_chunks(
    pattern: regex.Pattern, batches: Batches, chunk_chars: int
) -> Iterator[tuple[int | None, list[str]]]:
    """Yield `(doc_id, pretokens)` for each document in a sorted partition of chunks."""
    for (doc_id, _), rows in groupby(tasks.as_tuples(batches), itemgetter(0, 1)):
        parts, chunk_boundaries, num_copies = [], [], 0
        for _, _, chunk_index, text, bitmap in rows:
            num_copies += chunk_index == 0
            if chunk_index == len(parts):
                parts.append(text[:chunk_chars])
                offsets = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
                chunk_boundaries.append(offsets + chunk_index * chunk_chars)
        pretokens = _merge_chunks(pattern, "".join(parts), chunk_boundaries)
        for _ in range(num_copies):
            yield doc_id, pretokens


def _merge_chunks(
    pattern: regex.Pattern, text: str, chunk_boundaries: Iterable[np.ndarray]
) -> list[str]:
    """Split `text` into pre-tokens by merging the boundaries found in its chunks.

    A chunk may start inside a pre-token, so its boundaries are valid only from the first one that
    matches a confirmed boundary. If the overlap has no match, the text is rescanned until one does.
    """
    offsets = [0]
    for boundaries in chunk_boundaries:
        while offsets[-1] < boundaries[-1]:
            index = np.searchsorted(boundaries, offsets[-1])
            if boundaries[index] == offsets[-1]:
                offsets += boundaries[index + 1 :].tolist()
            else:
                offsets.append(pattern.match(text, offsets[-1]).end())
    return [text[start:end] for start, end in pairwise(offsets)] + pattern.findall(
        text, offsets[-1]
    )


def _encode_pretokenized(
    tokenizer: BytePairs, documents: Iterable[tuple[int | None, list[str]]]
) -> Iterator[Columns]:
    for batch in tasks.batch_items(
        documents, lambda document: len(document[1]), _PRETOKENS_PER_BATCH
    ):
        doc_ids, pretokens = zip(*batch, strict=True)
        pretoken_array = pa.array(pretokens, pa.large_list(pa.large_string()))
        ids = tokenizer.encode_pieces(
            pretoken_array.values, pretoken_array.offsets.to_numpy()
        )
        yield {"doc_id": list(doc_ids), "ids": ids}
