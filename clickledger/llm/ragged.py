"""Ragged arrays: many short sequences stored in one flat array, with start `offsets`.

This is Arrow's layout for strings and lists. It lets a kernel process all words in a batch with a
few vectorized operations, without allocating a Python object per word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_set(b" \t\n\v\f\r")


def look_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a table of 256 uint8 values, several times faster than indexing."""
    return np.frombuffer(data.tobytes().translate(table.astype(np.uint8)), np.uint8)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened in row order."""

    values: pa.Array
    starts: np.ndarray  # Byte offset of each word within the batch
    offsets: np.ndarray  # Start index of each text in `values`

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE) -> Words:
    """Split each text into maximal runs of `word_bytes`.

    If the table contains class IDs, a run also ends where the class changes. Class 0 is a delimiter.
    """
    data, offsets = flatten_bytes(texts)
    return split_runs(data, look_up(word_bytes, data), offsets)


def split_runs(data: np.ndarray, class_ids: np.ndarray, offsets: np.ndarray) -> Words:
    """Split each sequence in `data` into maximal runs of the same nonzero class."""
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
    starts = boundaries[runs]
    boundaries *= data.itemsize
    return Words(
        binary_array(data, boundaries).take(runs),
        starts,
        np.searchsorted(starts, offsets),
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning integer codes and the distinct values they index."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each sequence, returning 0 for empty sequences."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a time-major ordering so a recurrence can be vectorized across sequences.

    Returns the element indices grouped by time step (all first elements, then all second elements,
    and so on) and the offsets of those steps. Sequences are sorted by descending length, so those
    active at each step are a prefix of those active at the previous step.
    """
    lengths = np.diff(offsets)
    sorted_starts = offsets[np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = lengths_to_offsets(n_active)
    return (
        sorted_starts[concat_ranges(np.zeros_like(n_active), n_active)]
        + segment_ids(steps),
        steps,
    )
