"""A byte-level BPE tokenizer, vectorized over batches of pre-tokens."""

import base64
import heapq
import json
import os
from collections.abc import Iterable, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from clickledger.llm import ragged

# The pre-tokenization pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = ragged.byte_set(b" \t\n\v\f\r\xc2\xe1\xe2\xe3")
_NO_MERGE = np.iinfo(np.int32).max
_LONG_PRETOKEN_THRESHOLD = 96


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairs:
    """A BPE tokenizer. It is about the size of its vocabulary file, so it can be broadcast.

    Special tokens are not recognized: their strings are encoded as ordinary text.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Iterable[tuple[int, bytes, bytes]],
        pattern: str = SPLIT_PATTERN,
    ):
        """Build the token and merge lookup tables.

        `merges` are (rank, left, right) tuples, applied lowest rank first. The matches of
        `pattern` must cover any input text completely.
        """
        self.pattern = regex.compile(pattern)
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int64
        )
        rules = [
            (ids[a] * len(self._tokens) + ids[b], rank, ids[a + b])
            for rank, a, b in merges
        ]
        pair_keys, ranks, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(pair_keys)
        self._ranks = np.append(ranks, _NO_MERGE)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._merged[ranks] = merged_ids
        self._byte_ranks = self._rank(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairs":
        """Load a `.tiktoken` file. Any two tokens that concatenate to a third merge at its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = (
            (rank, token[:split_pos], token[split_pos:])
            for token, rank in ids.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ids and token[split_pos:] in ids
        )
        return cls(ids, merges, pattern)

    @classmethod
    def from_json(cls, path: str) -> "BytePairs":
        """Read a plain byte-level BPE model saved by the `tokenizers` library."""
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_plain
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        # The format maps space and non-printable bytes to code points starting at U+0100.
        # All other bytes map to themselves.
        remapped_bytes = [
            value for value in range(256) if value == 32 or not chr(value).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(codepoint_to_byte).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = (
            (rank, to_bytes(left), to_bytes(right))
            for rank, (left, right) in enumerate(pairs)
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            merges,
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Pre-tokenize and encode each text.

        Under `SPLIT_PATTERN`, a space before a non-whitespace character always starts a pre-token.
        The texts are split at these boundaries so that each distinct segment is encoded only once.
        """
        data, offsets = ragged.flatten_bytes(texts)
        is_boundary = self._sure_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, unique_segments = ragged.factorize(ragged.binary_array(data, boundaries))

        data, segment_offsets = ragged.flatten_bytes(unique_segments)
        chunk_offsets = np.union1d(
            0,
            segment_offsets[~self._sure_starts(data, segment_offsets)[segment_offsets]],
        )
        chunks = (
            ragged.binary_array(data, chunk_offsets).cast(pa.large_string()).to_pylist()
        )
        pretokens = pa.array(
            list(chain(*map(self.pattern.findall, chunks))), pa.large_string()
        )
        encoded = self.encode_pieces(
            pretokens,
            np.searchsorted(ragged.flatten_bytes(pretokens)[1], segment_offsets),
        )
        return _concatenate(encoded.take(codes), np.searchsorted(boundaries, offsets))

    def encode_pieces(
        self, pretokens: pa.Array, offsets: np.ndarray
    ) -> pa.LargeListArray:
        """Encode each pre-token separately and concatenate the ids between consecutive offsets."""
        codes, unique_pretokens = ragged.factorize(pretokens)
        data, byte_offsets = ragged.flatten_bytes(unique_pretokens)
        ids = self._byte_ids[data]
        lengths = np.diff(byte_offsets)
        ranks = np.full(len(data), _NO_MERGE, np.int64)
        ranks[:-1] = self._byte_ranks[data[:-1].astype(np.int64) << 8 | data[1:]]
        ranks[byte_offsets[1:] - 1] = _NO_MERGE
        for length in np.unique(lengths):
            indices = byte_offsets[:-1][lengths == length, None] + np.arange(length)
            if length <= _LONG_PRETOKEN_THRESHOLD:
                ids[indices] = self._merge_together(ids[indices], ranks[indices])
            else:
                ids[indices] = [
                    self._merge_long(ids[row], ranks[row]) for row in indices
                ]
        is_token = ids >= 0
        token_offsets = ragged.lengths_to_offsets(
            ragged.segment_sum(is_token, byte_offsets)
        )
        encoded = pa.LargeListArray.from_arrays(
            token_offsets, ids[is_token].astype(np.int32)
        )
        return _concatenate(encoded.take(codes), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode non-null lists of ids to raw bytes. Raise IndexError for a null or unknown id."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary")
        data, offsets = ragged.flatten_bytes(tokens)
        return ragged.binary_array(
            data, offsets[ragged.lengths_to_offsets(ids.value_lengths().to_numpy())]
        )

    def _sure_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        if self.pattern.pattern == SPLIT_PATTERN:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_start[spaces] = ~_WHITESPACE_LEAD_BYTES[data[spaces + 1]]
            is_start[offsets - 1] = False
        return is_start

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left * len(self._tokens) + right)]

    def _merge_together(self, ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Apply BPE merges to equal-length pre-tokens, one per row, and pad the results with -1.

        `ranks` holds the merge rank of each token with the next. In every iteration, each row
        merges its lowest-ranked pair and shrinks by one token, or finishes if no merge applies.
        """
        result, rows = np.full_like(ids, -1), np.arange(len(ids))
        while len(rows):
            width = ids.shape[1]
            columns = ranks.argmin(axis=1)
            merge_pos = np.arange(len(rows)) * width + columns
            can_merge = ranks.ravel()[merge_pos] != _NO_MERGE
            result[rows[~can_merge], :width] = ids[~can_merge]
            rows, merge_pos, columns = (
                rows[can_merge],
                merge_pos[can_merge],
                columns[can_merge],
            )

            ids, ranks = ids.ravel(), ranks.ravel()
            ids[merge_pos], ranks[merge_pos] = self._merged[ranks[merge_pos]], _NO_MERGE
            with_left = merge_pos[columns > 0]
            with_right = merge_pos[columns < width - 2]
            ranks[with_left - 1] = self._rank(ids[with_left - 1], ids[with_left])
            ranks[with_right] = self._rank(ids[with_right], ids[with_right + 2])
            keep_mask = np.repeat(can_merge, width)
            keep_mask[merge_pos + 1] = False
            ids, ranks = (
                values[keep_mask].reshape(len(rows), width - 1)
                for values in (ids, ranks)
            )
        return result

    def _merge_long(self, byte_ids: np.ndarray, byte_ranks: np.ndarray) -> list[int]:
        """Apply BPE merges to one long pre-token in O(n log n), marking removed tokens with -1."""
        ids = byte_ids.tolist()
        ranks = byte_ranks.tolist()
        end = len(byte_ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ids[pos] < 0 or ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
                pair_key = (
                    ids[left] * len(self._tokens) + ids[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                ranks[left] = _NO_MERGE
                if pair_key in self._pairs:
                    ranks[left] = int(self._ranks[self._pairs.get_loc(pair_key)])
                    heapq.heappush(heap, (ranks[left], left))
        return ids


def _concatenate(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[offsets], lists.values
    )
