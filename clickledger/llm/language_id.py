"""Span-level language identification for mixed-language text.

Each word's candidates are restricted to the languages written in its script, then scored by
character n-grams. Viterbi decoding finds the best label sequence over all words, with a penalty
for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm import ragged, scripts, tasks
from clickledger.llm.tasks import Batches, Columns

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E37_79B1)
_POOLED_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.01
# Caps the penalty that a single word can contribute against a candidate language.
_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1000.0
_TEXT_BYTES_PER_BATCH = 6 << 20
_SCORES_PER_BATCH = 48 << 20
_PREDICTION_SCHEMA = (
    "doc_id BIGINT, lang_pred STRING, score DOUBLE, "
    "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language weights for hashed n-grams and candidate flags for scripts."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Score each word against each language, relative to the word's best candidate."""
        code_points, offsets = _code_points(words)
        ngram_buckets, ngram_offsets = _hash_ngrams(
            code_points, offsets, len(self.weights)
        )
        position_scores = sum(
            self.weights.take(buckets, axis=0) for buckets in ngram_buckets
        )
        scores = (
            ragged.segment_sum(position_scores, ngram_offsets, np.float32)
            / _MAX_NGRAM_LENGTH
        )
        is_candidate = self.candidates[
            scripts.script_table()[code_points[offsets[:-1]]]
        ]
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        return np.where(
            is_candidate, np.maximum(scores, -_WORD_EVIDENCE), _EXCLUDED_SCORE
        )


def train_profiles(
    documents: DataFrame, buckets: int = 1 << 17, max_languages: int = 256
) -> LanguageProfiles:
    """Train profiles from the n-gram and script counts of documents with a non-null `lang`.

    Profiles use four bytes per bucket per language. Raises `ValueError` if `lang` has more than
    `max_languages` distinct values. If no labelled text has a letter, the only language is `und`.
    """
    labelled = tasks.select_texts(documents, "lang").filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    partial_counts = tasks.map_partitions(
        labelled,
        partial(_count_ngrams_and_scripts, buckets),
        tasks.ARRAY_SEGMENT_SCHEMA,
    )
    counts_by_language = {
        name: counts
        for name, counts in tasks.sum_arrays(partial_counts).items()
        if counts.any()
    }
    counts_by_language = counts_by_language or {
        UNDETERMINED: np.ones(buckets + scripts.NUM_SCRIPT_IDS)
    }
    # Sort by descending frequency so that ties resolve to the most frequent language.
    languages = sorted(
        counts_by_language, key=lambda name: (-counts_by_language[name].sum(), name)
    )
    ngram_counts, script_counts = np.split(
        np.stack([counts_by_language[name] for name in languages], axis=1), [buckets]
    )

    ngram_counts[0] = 0
    frequencies = ngram_counts / ngram_counts.sum(axis=0)
    pooled_frequencies = frequencies.mean(axis=1, keepdims=True)
    weights = np.log(
        _POOLED_SHARE + frequencies / np.maximum(pooled_frequencies, 1e-300)
    ).astype(np.float32)
    candidates = script_counts / script_counts.sum(axis=0) >= _MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageProfiles(languages, weights, candidates)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Return `doc_id`, the primary language `lang_pred`, a `score` from 0 to 1, and `spans`.

    Spans are half-open code point ranges from `start` to `end` that cover the text without gaps.
    The primary language is the one whose spans contain the most letters. The score is its fraction
    of all letters, multiplied by the probability of that language given the words in those spans.

    Text that is null or has no letters is `und`, with score 0 and no spans. A script unseen in
    training excludes no language. Returns one row per input row, including duplicates.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **_predict_languages(
                batch["text"], broadcast_profiles.value, switch_penalty
            ),
        }

    batch_bytes = min(
        _TEXT_BYTES_PER_BATCH, _SCORES_PER_BATCH // len(profiles.languages)
    )
    return tasks.map_texts(
        tasks.select_texts(documents), predict_batch, _PREDICTION_SCHEMA, batch_bytes
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximize each sequence's total score minus `penalty` per switch."""
    order, steps = ragged.time_major_order(offsets)
    steps = list(pairwise(steps.tolist()))
    # Each row becomes the best path score ending in each label, minus the previous step's best.
    path_scores = scores.take(order, axis=0)
    for (previous_start, _), (start, end) in pairwise(steps):
        previous = path_scores[previous_start : previous_start + end - start]
        previous -= previous.max(axis=1, keepdims=True)
        path_scores[start:end] += np.maximum(previous, -penalty)

    path = path_scores.argmax(axis=1)
    can_keep_label = (path_scores >= -penalty).ravel()
    row_starts = np.arange(len(path_scores)) * path_scores.shape[1]
    for (start, end), (previous_start, _) in pairwise(reversed(steps)):
        previous = slice(previous_start, previous_start + end - start)
        next_labels = path[start:end]
        np.copyto(
            path[previous],
            next_labels,
            where=can_keep_label[row_starts[previous] + next_labels],
        )
    labels = np.empty_like(path)
    labels[order] = path
    return labels


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.flatten_bytes(words)
    return data.view(np.uint32), offsets // 4


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each position, for each n, and word offsets.

    Words are padded with a space on both sides. Bucket 0 is reserved for positions too close to
    the start of a word to form a full n-gram.
    """
    padded = np.insert(code_points, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    positions = ragged.concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
    hashes, ngram_buckets = np.zeros_like(padded), []
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(padded, lag)) * _HASH_MULTIPLIER
        ngram_buckets.append(
            np.where(
                positions >= lag - 1, (hashes >> 8) % np.uint32(buckets - 1) + 1, 0
            )
        )
    return ngram_buckets, offsets


def _count_ngrams_and_scripts(buckets: int, batches: Batches) -> Iterator[Columns]:
    """Yield n-gram counts followed by per-script word counts for each language in a partition."""
    counts_by_language = defaultdict(lambda: np.zeros(buckets + scripts.NUM_SCRIPT_IDS))
    for batch in batches:
        for language in batch["lang"].unique():
            counts = counts_by_language[language.as_py()]
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in tasks.rebatch_by_size([language_batch], _TEXT_BYTES_PER_BATCH):
                words, word_counts = pc.value_counts(
                    scripts.split_words_by_script(chunk["text"]).values
                ).flatten()
                code_points, offsets = _code_points(words)
                ngram_buckets, ngram_offsets = _hash_ngrams(
                    code_points, offsets, buckets
                )
                weights = np.repeat(
                    word_counts.to_numpy().astype(np.float64), np.diff(ngram_offsets)
                )
                counts[:buckets] += sum(
                    np.bincount(bucket_ids, weights, buckets)
                    for bucket_ids in ngram_buckets
                )
                script_ids = scripts.script_table()[code_points[offsets[:-1]]]
                counts[buckets:] += np.bincount(
                    script_ids, word_counts.to_numpy(), scripts.NUM_SCRIPT_IDS
                )
    for language, counts in counts_by_language.items():
        yield tasks.to_array_segments(language, counts)


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> Columns:
    words = scripts.split_words_by_script(texts)
    word_ids, distinct_words = ragged.factorize(words.values)
    code_points, code_point_offsets = _code_points(distinct_words)
    letter_counts = ragged.segment_sum(
        scripts.letter_table()[code_points], code_point_offsets
    )[word_ids]
    scored_indices = np.flatnonzero(letter_counts)
    offsets = np.searchsorted(scored_indices, words.offsets)
    scores = profiles.word_scores(distinct_words).take(word_ids[scored_indices], axis=0)
    labels = viterbi(scores, offsets, penalty)

    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
    span_labels = labels[boundaries[:-1]]
    span_offsets = np.searchsorted(boundaries, offsets)
    text_indices = ragged.segment_ids(span_offsets)
    letters_by_language = np.zeros((len(texts), len(profiles.languages)))
    np.add.at(
        letters_by_language,
        (text_indices, span_labels),
        ragged.segment_sum(letter_counts[scored_indices], boundaries),
    )
    primary_labels = letters_by_language.argmax(axis=1)

    logits = (
        ragged.segment_sum(scores, boundaries, np.float64)
        * (span_labels == primary_labels[text_indices])[:, None]
    )
    logits = ragged.segment_sum(logits, span_offsets, np.float64)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), primary_labels] / odds.sum(axis=1)

    languages = pa.array([*profiles.languages, UNDETERMINED])
    text_offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_first = np.diff(text_indices, prepend=-1) > 0
    is_last = np.diff(text_indices, append=len(texts)) > 0
    starts = np.where(
        is_first,
        0,
        words.starts[scored_indices[boundaries[:-1]]] - text_offsets[text_indices],
    )
    ends = np.where(is_last, np.diff(text_offsets)[text_indices], np.roll(starts, -1))
    spans = pa.record_batch(
        {"start": starts, "end": ends, "lang": languages.take(span_labels)}
    )
    return {
        "lang_pred": languages.take(
            np.where(
                letters_by_language.any(axis=1), primary_labels, len(languages) - 1
            )
        ),
        "score": confidence
        * letters_by_language.max(axis=1)
        / np.maximum(letters_by_language.sum(axis=1), 1),
        "spans": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
    }
