"""Exact text statistics for quality rules, computed in a single pass over each text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.llm import ragged, tasks
from clickledger.llm.tasks import Columns

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_REPEAT_WORDS = 8
_NON_NEWLINE = ~ragged.byte_set(b"\n")
_CHARACTER_KINDS = {
    "word_chars": ragged.NON_WHITESPACE & ~ragged.byte_set(bytes(range(0x80, 0xC0))),
    "n_symbols": ragged.byte_set(b"#*$%&|<>"),
    "n_capitals": ragged.byte_set(string.ascii_uppercase.encode()),
    "n_digits": ragged.byte_set(string.digits.encode()),
    "n_punctuation": ragged.byte_set(string.punctuation.encode()),
}


def compute_text_statistics(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `doc_id`, `extra_cols` as strings, and these counts (all 0 for null or empty text):

    - `n_words`, `word_chars`: words split on ASCII whitespace, and their total code points
    - `n_symbols`: characters in `#*$%&|<>`
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text
    - `n_stutters`: words identical to the previous word
    - `n_capitals`, `n_digits`, `n_punctuation`: ASCII uppercase letters, digits and punctuation
    """

    def compute_counts(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        words = ragged.split_words(texts)
        data, offsets = ragged.flatten_bytes(texts)
        columns = {name: batch[name] for name in ("doc_id", *extra_cols)}
        for name, byte_mask in _CHARACTER_KINDS.items():
            columns[name] = ragged.segment_sum(ragged.look_up(byte_mask, data), offsets)
        columns["n_lines"], columns["n_dup_lines"] = _count_lines(texts, words)
        # Pack (text index, word ID) so that keys match only for the same word in the same text.
        keys = (
            ragged.segment_ids(words.offsets) << 32 | ragged.factorize(words.values)[0]
        )
        return columns | {
            "n_words": words.counts,
            "n_repeat_words": ragged.segment_sum(
                _in_repeated_window(keys), words.offsets
            ),
            "n_stutters": ragged.segment_sum(
                np.diff(keys, prepend=-1) == 0, words.offsets
            ),
        }

    fields = ["doc_id BIGINT", *(f"{name} STRING" for name in extra_cols)]
    schema = ", ".join(fields + [f"{name} BIGINT" for name in COUNT_COLUMNS])
    return tasks.map_texts(
        tasks.select_texts(documents, *extra_cols), compute_counts, schema
    )


def _count_lines(texts: pa.Array, words: ragged.Words) -> tuple[np.ndarray, np.ndarray]:
    lines = ragged.split_words(texts, _NON_NEWLINE)
    has_word = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    row_ids = ragged.segment_ids(lines.offsets)[has_word]
    distinct = np.unique(row_ids << 32 | ragged.factorize(lines.values)[0][has_word])
    counts = np.bincount(row_ids, minlength=len(texts))
    return counts, counts - np.bincount(distinct >> 32, minlength=len(texts))


def _in_repeated_window(keys: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams by prefix doubling: one repeats only if both halves do."""
    starts = np.arange(len(keys))
    ngram_keys = keys
    width = 1
    while True:
        ngram_ids, _ = ragged.factorize(ngram_keys)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == _REPEAT_WORDS:
            break
        id_by_start = np.full(len(keys) + width, -1)
        id_by_start[starts] = ngram_ids
        starts = starts[id_by_start[starts + width] >= 0]
        ngram_keys = id_by_start[starts] << 32 | id_by_start[starts + width]
        width *= 2
    is_covered = np.zeros(len(keys), bool)
    for offset in range(_REPEAT_WORDS):
        is_covered[starts + offset] = True
    return is_covered
