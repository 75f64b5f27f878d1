"""Score full documents with a gated recurrent language model trained on the corpus.

Text is split on ASCII whitespace, ASCII-lowercased and terminated by an end-of-document token. The
vocabulary is an unbounded table of all training tokens. The network predicts a token's class,
determined by its two-byte suffix, and then its slot within that class. The most frequent words in
a class each have a dedicated slot. The rest share the last slot with one unknown word, in
proportion to their counts plus 0.5. Every text thus has a probability, and these sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm import ragged, tasks
from clickledger.llm.recurrent import END, Network, NetworkShape, Trainer
from clickledger.llm.tasks import Batches, Columns
from clickledger.operators.skew import skew_safe_join
from clickledger.session import materialize

SMOOTHING = 0.5

_END_TOKEN = b""  # Safe sentinel because words are never empty
_MAX_COMMON_WORD_LENGTH = 64
_TEXT_BYTES_PER_BATCH = 8 << 20
_DEFAULT_NETWORK_SHAPE = NetworkShape()
_PARTIAL_SCORE_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, count_logs DOUBLE, network_logs DOUBLE, "
    "rare ARRAY<STRUCT<token: BINARY, times: BIGINT>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The broadcast subset of the vocabulary: a bounded number of short, frequent words."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    shared_symbols: np.ndarray  # Indexed by two-byte word suffix
    symbol_counts: np.ndarray  # Smoothed counts over the full vocabulary
    documents: int

    def read(self, texts: pa.Array) -> tuple[ragged.Words, np.ndarray, np.ndarray]:
        """Tokenize texts into words, lexicon indices (-1 if absent) and symbols including `END`."""
        words = ragged.split_words(pc.ascii_lower(texts))
        lexicon_indices = pc.index_in(words.values, self.words).fill_null(-1).to_numpy()
        symbols = np.append(self.symbols, END).astype(np.int32)[lexicon_indices]
        rare_indices = np.flatnonzero(lexicon_indices < 0)
        symbols[rare_indices] = self.shared_symbols[
            _encode_suffixes(words.values.take(rare_indices))
        ]
        return words, lexicon_indices, np.insert(symbols, words.offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary."""

    network: Network
    lexicon: Broadcast
    rare_counts: DataFrame  # `token` and `count` of all words outside the lexicon
    tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame,
    shape: NetworkShape = _DEFAULT_NETWORK_SHAPE,
    rounds: int = 3,
    learning_rate: float = 0.02,
    window_steps: int = 16,
    common_words: int = 1 << 18,
) -> LanguageModel:
    """Count all tokens in `documents` and train the network for one epoch.

    Documents are hashed into `rounds` shards, one per round. In each round, every task trains a
    replica on its partition, truncating backpropagation every `window_steps` steps. The replicas
    are then averaged, weighted by token count, and the learning rate is halved. The weights
    therefore depend on the input partitioning, but the counts do not.

    At most `common_words` words of up to 64 bytes are broadcast. Null text is treated as empty.
    With no documents, the model has an empty vocabulary but is still a valid distribution.
    """
    texts = tasks.select_texts(documents)
    schema = "token BINARY, count BIGINT"
    partial_counts = tasks.map_texts(
        texts.select("text"), _count_tokens, schema, _TEXT_BYTES_PER_BATCH
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    is_short = F.octet_length("token").between(1, _MAX_COMMON_WORD_LENGTH)
    frequency_band = (
        F.when(is_short, F.floor(F.log("count") * 16)).otherwise(-1).alias("band")
    )
    histogram = sorted(
        counts.groupBy(frequency_band).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    band_ids, band_sizes, band_totals = np.array(histogram, np.int64).reshape(-1, 3).T
    is_common = frequency_band > int(
        band_ids[np.cumsum(band_sizes) > common_words].max(initial=-1)
    )
    lexicon = _build_lexicon(counts, counts.filter(is_common), shape)

    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)
    network = Network.from_counts(shape, lexicon.symbol_counts)
    for round_index in range(rounds):
        shard = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == round_index)
        train_partition = partial(
            _train_replica,
            broadcast_lexicon,
            network,
            learning_rate / 2**round_index,
            window_steps,
        )
        if sums := tasks.sum_arrays(
            tasks.map_partitions(shard, train_partition, tasks.ARRAY_SEGMENT_SCHEMA)
        ):
            network = Network(shape, sums["weights"] / sums["tokens"])
    rare_counts = counts.filter(~is_common)
    return LanguageModel(
        network,
        broadcast_lexicon,
        rare_counts,
        int(band_totals.sum()),
        int(band_sizes.sum()),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` under the model and
    `base_score` under a smoothed unigram baseline. Common words are looked up in the broadcast
    lexicon; counts for all other words come from a join with the vocabulary.

    Null or empty text is scored as a single end-of-document token. Returns one row per input row,
    including duplicates and rows with a null `doc_id`.
    """
    score_batch = partial(_score_batch, model.lexicon, model.network)
    partial_scores = tasks.map_partitions(
        tasks.select_texts(documents),
        lambda batches: map(
            score_batch, tasks.bucket_by_length(batches, _TEXT_BYTES_PER_BATCH)
        ),
        _PARTIAL_SCORE_SCHEMA,
    )
    # Materialize to make the row ids stable. They also distinguish duplicate rows.
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    # The partial scores treat every rare word as unseen, so correct them with the actual counts.
    correction = F.col("times") * F.log10(1 + F.col("count") / SMOOTHING)
    rare_word_corrections = (
        skew_safe_join(
            partial_scores.select("row", F.inline("rare")), model.rare_counts, ["token"]
        )
        .groupBy("row")
        .agg(F.sum("times").alias("seen"), F.sum(correction).alias("gain"))
    )
    log_counts = F.col("count_logs") + F.coalesce("gain", F.lit(0.0))
    smoothed_total = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    return partial_scores.join(rare_word_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        (log_counts + F.col("network_logs")).alias("score"),
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    words = ragged.split_words(pc.ascii_lower(batch["text"])).values
    end_tokens = pa.repeat(pa.scalar(_END_TOKEN, words.type), len(batch))
    tokens, counts = pc.value_counts(pa.chunked_array([words, end_tokens])).flatten()
    return {"token": tokens, "count": counts}


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each word as an integer."""
    data, offsets = ragged.flatten_bytes(words)
    ends = offsets[1:]
    return (
        np.where(np.diff(offsets) > 1, data[ends - 2].astype(np.int64) << 8, 0)
        | data[ends - 1]
    )


def _build_lexicon(
    counts: DataFrame, common_counts: DataFrame, shape: NetworkShape
) -> Lexicon:
    """Build the lexicon: class 0 is `END`, top suffixes get a class each, others share class 1."""
    last_bytes = F.conv(F.right(F.hex("token"), F.lit(4)), 16, 10).cast("int")
    suffix = F.when(F.col("token") != _END_TOKEN, last_bytes)
    counts_by_suffix = dict(
        counts.groupBy(suffix).agg(F.sum(F.col("count") + SMOOTHING)).collect()
    )
    end_count = counts_by_suffix.pop(None, SMOOTHING)
    suffix_counts = np.zeros(1 << 16)
    suffix_counts[list(counts_by_suffix)] = list(counts_by_suffix.values())
    classes = np.ones(1 << 16, np.int64)
    top_suffixes = np.argsort(-suffix_counts, kind="stable")[: shape.classes - 2]
    classes[top_suffixes] = range(2, shape.classes)
    shared_symbols = (classes + 1) * shape.slots - 1

    table = common_counts.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    words = table["token"].combine_chunks().cast(pa.large_binary())
    word_counts = table["count"].to_numpy()
    symbols = shared_symbols[_encode_suffixes(words)]
    symbol_counts = np.bincount(
        shared_symbols, suffix_counts, shape.classes * shape.slots
    )
    symbol_counts[END] = end_count
    for shared_symbol in np.unique(shared_symbols):
        top_indices = np.flatnonzero(symbols == shared_symbol)[: shape.slots - 1]
        symbols[top_indices] = shared_symbol - 1 - np.arange(len(top_indices))
        symbol_counts[symbols[top_indices]] = word_counts[top_indices] + SMOOTHING
        symbol_counts[shared_symbol] += (
            SMOOTHING - symbol_counts[symbols[top_indices]].sum()
        )
    return Lexicon(
        words, word_counts, symbols, shared_symbols, symbol_counts, int(end_count)
    )


def _train_replica(
    lexicon: Broadcast,
    start: Network,
    learning_rate: float,
    steps: int,
    batches: Batches,
) -> Iterator[Columns]:
    trainer = Trainer(start, learning_rate, steps)
    for batch in tasks.rebatch_by_size(batches, _TEXT_BYTES_PER_BATCH):
        trainer.learn(lexicon.value.read(batch["text"])[2])
    if trainer.tokens:
        yield tasks.to_array_segments(
            "weights", trainer.network.values * float(trainer.tokens)
        )
        yield tasks.to_array_segments("tokens", np.array([trainer.tokens]))


def _score_batch(shared: Broadcast, network: Network, batch: pa.RecordBatch) -> Columns:
    lexicon: Lexicon = shared.value
    words, lexicon_indices, symbols = lexicon.read(batch["text"])
    offsets = words.offsets + np.arange(len(words.offsets))
    log_normalizers = ragged.segment_sum(
        np.log(lexicon.symbol_counts[symbols]), offsets, np.float64
    )
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)[lexicon_indices]
    log_end_count = math.log10(lexicon.documents + SMOOTHING)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": words.counts + 1,
        "n_known": ragged.segment_sum(lexicon_indices >= 0, words.offsets)
        + (lexicon.documents > 0),
        "count_logs": ragged.segment_sum(log_counts, words.offsets, np.float64)
        + log_end_count,
        "network_logs": (network.log_likelihoods(symbols, offsets) - log_normalizers)
        / math.log(10),
        "rare": _count_term_frequencies(words, np.flatnonzero(lexicon_indices < 0)),
    }


def _count_term_frequencies(words: ragged.Words, word_indices: np.ndarray) -> pa.Array:
    """Return each text's term frequencies for the words at `word_indices`."""
    word_ids, distinct_words = ragged.factorize(words.values.take(word_indices))
    text_indices = np.searchsorted(words.offsets, word_indices, side="right") - 1
    keys, counts = np.unique(text_indices << 32 | word_ids, return_counts=True)
    entries = pa.record_batch(
        {"token": distinct_words.take(keys & 0xFFFF_FFFF), "times": counts}
    )
    offsets = np.searchsorted(keys, np.arange(len(words.offsets)) << 32)
    return pa.ListArray.from_arrays(offsets, entries.to_struct_array())
