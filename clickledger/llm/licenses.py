"""License detection using a positional index of each template's rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Only the
highest-weighted words are used as anchors: just enough that a text containing none of them cannot
reach the minimum coverage. Each anchor occurrence gives a candidate start position, and the
remaining template words are then checked at their expected offsets from that start.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm import ragged, tasks
from clickledger.llm.license_notices import DEFAULT_TEMPLATES, LicenseTemplate
from clickledger.llm.tasks import Batches, Columns

_ASCII_WORD_BYTES = (string.ascii_lowercase + string.digits).encode()
_WORD_BYTES = ragged.byte_set(_ASCII_WORD_BYTES + bytes(range(0x80, 0x100)))
# Position tolerance (slop): allow a shift of one word per this many template words.
_WORDS_PER_SHIFT = 10
_SCAN_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, matches "
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, template: STRING, label: STRING, coverage: DOUBLE>>"
)


@dataclass(frozen=True)
class _Postings:
    """A template encoded as word IDs, with per-position weights and anchor positions."""

    template: LicenseTemplate
    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    key_phrases: list[range]


@dataclass(frozen=True)
class LicenseIndex:
    """Index of license templates. Its size depends on the templates, not on the corpus."""

    vocabulary: pa.Array
    postings: list[_Postings]
    min_coverage: float


class _PositionalIndex:
    """Positions of each vocabulary word in a batch, encoded as row index * 2^32 + word offset."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words = _split_words(texts)
        word_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_ids >= 0)
        hits = hits[np.argsort(word_ids[hits], kind="stable")]
        row_ids = np.searchsorted(words.offsets, hits, side="right") - 1
        self.word_counts = words.counts
        self._positions = (row_ids << 32) + hits - words.offsets[row_ids]
        self._offsets = np.searchsorted(word_ids[hits], np.arange(len(vocabulary) + 1))

    def of(self, word_id: int) -> np.ndarray:
        return self._positions[self._offsets[word_id] : self._offsets[word_id + 1]]

    def has(self, word_id: int, positions: np.ndarray, slop: int = 0) -> np.ndarray:
        hits = self.of(word_id)
        return hits.searchsorted(positions - slop) < hits.searchsorted(
            positions + slop, "right"
        )


def build_index(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.8,
) -> LicenseIndex:
    """Index `templates`, weighting each word by its IDF across `documents`.

    A match must cover at least `min_coverage` of the template's weight and all its key phrases.
    """
    tokenized = [_tokenize_text(template.text) for template in templates]
    word_to_id = {
        word: i
        for i, word in enumerate(sorted({w for text in tokenized for w in text}))
    }
    vocabulary = pa.array(list(word_to_id), pa.large_binary())
    count_fn = partial(_count_document_frequencies, vocabulary)
    partials = tasks.map_partitions(
        tasks.select_texts(documents), count_fn, tasks.ARRAY_SEGMENT_SCHEMA
    )
    counts = tasks.sum_arrays(partials).get("documents", np.zeros(len(word_to_id) + 1))
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))

    postings = []
    for template, tokens in zip(templates, tokenized, strict=True):
        word_ids = np.array([word_to_id[word] for word in tokens], np.int64)
        weights = idf[word_ids] / idf[word_ids].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        n_anchors = (
            np.searchsorted(np.cumsum(weights[rarest_first]), 1 - min_coverage + 1e-9)
            + 1
        )
        key_phrases = [
            _find_key_phrase(_tokenize_text(p), tokens) for p in template.key_phrases
        ]
        postings.append(
            _Postings(
                template, word_ids, weights, rarest_first[:n_anchors], key_phrases
            )
        )
    return LicenseIndex(
        vocabulary, [entry for entry in postings if len(entry.words)], min_coverage
    )


def scan_documents(documents: DataFrame, index: LicenseIndex) -> DataFrame:
    """Scan each full text and return `doc_id`, `n_words` and all `matches`, sorted by start.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each
    match spans word positions [`start`, `end`) and includes its `template`, `label` and `coverage`.
    Null text is treated as empty. Returns one row per input row, including duplicates and rows
    with a null `doc_id`.
    """
    index_bc = documents.sparkSession.sparkContext.broadcast(index)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        positions = _PositionalIndex(batch["text"], index_bc.value.vocabulary)
        matches = [[] for _ in range(len(batch))]
        for postings in index_bc.value.postings:
            for row_id, match in _find_matches(
                postings, positions, index_bc.value.min_coverage
            ):
                matches[row_id].append(match)
        sorted_matches = list(map(sorted, matches))
        return {
            "doc_id": batch["doc_id"],
            "n_words": positions.word_counts,
            "matches": sorted_matches,
        }

    return tasks.map_texts(
        tasks.select_texts(documents), scan_batch, _SCAN_RESULT_SCHEMA
    )


def _find_matches(
    postings: _Postings, positions: _PositionalIndex, min_coverage: float
) -> Iterator[tuple[int, tuple]]:
    """Yield (row index, match) for each match of one template in a batch."""
    word_ids = postings.words
    template = postings.template
    slop = len(word_ids) // _WORDS_PER_SHIFT
    starts = np.unique(
        np.concatenate([positions.of(word_ids[i]) - i for i in postings.anchors])
    )
    if len(starts) == 0:
        return
    missing_weight = np.zeros(len(starts))
    for i, word_id in enumerate(word_ids):
        missing_weight += postings.weights[i] * ~positions.has(
            word_id, starts + i, slop
        )
    coverage = 1 - missing_weight
    is_match = coverage >= min_coverage
    for phrase_range in postings.key_phrases:
        shifted = starts[is_match, None] + np.arange(-slop, slop + 1)
        has_phrase = np.all(
            [positions.has(word_ids[i], shifted + i) for i in phrase_range], axis=0
        )
        is_match[is_match] = has_phrase.any(axis=1)
    starts = starts[is_match]
    coverage = coverage[is_match]

    # Shifted words give several nearby starts for the same passage, so keep only the best one.
    group_starts = np.flatnonzero(
        np.diff(starts, prepend=starts[:1] - len(word_ids)) > 2 * slop
    )
    for group_start, group_end in zip(
        group_starts, [*group_starts[1:], len(starts)], strict=False
    ):
        best = group_start + coverage[group_start:group_end].argmax()
        row_id = round(starts[best] / (1 << 32))
        start = int(starts[best]) - (row_id << 32)
        span = max(start, 0), min(
            start + len(word_ids), int(positions.word_counts[row_id])
        )
        yield row_id, (*span, template.name, template.label, float(coverage[best]))


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Batches
) -> Iterator[Columns]:
    """Count each word's document frequency in a partition. The last entry is the document total."""
    counts = np.zeros(len(vocabulary) + 1)
    for batch in tasks.rebatch_by_size(batches):
        positions = _PositionalIndex(batch["text"], vocabulary)
        row_ids = (positions.of(word_id) >> 32 for word_id in range(len(vocabulary)))
        counts += [
            *(np.count_nonzero(np.diff(ids, prepend=-1)) for ids in row_ids),
            len(batch),
        ]
    yield tasks.to_array_segments("documents", counts)


def _split_words(texts: pa.Array) -> ragged.Words:
    return ragged.split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _tokenize_text(text: str) -> list[bytes]:
    return _split_words(pa.array([text])).values.to_pylist()


def _find_key_phrase(phrase: list[bytes], tokens: list[bytes]) -> range:
    for start in range(len(tokens)):
        if phrase and tokens[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(f"The key phrase {b' '.join(phrase)!r} is not in its template")
