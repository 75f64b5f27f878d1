"""Queries that run each operator on a corpus directory's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (
    chat,
    embedding_dedup,
    language_id,
    language_model,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    tokenization,
)
from clickledger.llm.byte_pairs import BytePairs, get_tokenizer_path
from clickledger.llm.corpus import Corpus, in_fold
from clickledger.llm.license_notices import LICENSE_NAMES

RANKS_FILE = "byte_bpe_50k.tiktoken"
MODEL_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on three quarters of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    documents = corpus.documents()
    model = quality_classifier.train_classifier(
        documents, corpus.labels().filter(~held_out)
    )
    scored_df = quality_classifier.score_documents(documents, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood under a model trained on four fifths of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    held_out = in_fold(1, 5)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    vocabulary = BytePairs.from_ranks(get_tokenizer_path(RANKS_FILE))
    encoded_df = tokenization.encode_documents(
        Corpus(spark, data_dir).documents(), vocabulary
    )
    return tokenization.decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster."""
    return simhash.find_near_duplicates(Corpus(spark, data_dir).documents())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers per language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality_rules.evaluate_quality(Corpus(spark, data_dir).documents())
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language using profiles trained on two thirds of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    held_out = in_fold(1, 3)
    profiles = language_id.train_profiles(documents.filter(~held_out))
    return language_id.identify_languages(documents, profiles).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster among vectors with the same label."""
    return embedding_dedup.find_near_duplicate_vectors(
        Corpus(spark, data_dir).embeddings()
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training windows of up to 2,048 tokens, with loss masks."""
    vocabulary = BytePairs.from_ranks(get_tokenizer_path(RANKS_FILE))
    conversations = Corpus(spark, data_dir).conversations()
    return chat.format_conversations(conversations, vocabulary, chat.TokenBudget())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and checksum."""
    vocabulary = BytePairs.from_json(get_tokenizer_path(MODEL_FILE))
    pieces = packing.tokenize_and_split(
        Corpus(spark, data_dir).documents(), vocabulary, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses each document names or quotes, and locate the three common license names."""
    documents = Corpus(spark, data_dir).documents()
    scanned_df = licenses.scan_documents(documents, licenses.build_index(documents))
    base_names = [template.name for template in LICENSE_NAMES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
