"""Training data pipeline: quality rules, quality classifier, near-deduplication and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All but the last
filter `docs` and leave its columns unchanged. Empty input produces empty output.
The classifier filters individual rows. The rules and SimHash filter by `doc_id`: if one row is
rejected, all rows with that ID are dropped. Null IDs are treated as equal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import packing, quality_classifier, quality_rules, simhash
from clickledger.llm.byte_pairs import BytePairs, get_tokenizer_path
from clickledger.llm.corpus import Corpus
from clickledger.llm.queries import END_OF_DOCUMENT, MODEL_FILE
from clickledger.llm.selection import deduplicate_by_id, exclude_documents
from clickledger.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove short and repetitive documents, and outliers within their language and source.

    Null or empty text counts as too short. A null `lang` or `source` forms its own group.
    """
    return exclude_documents(
        docs, quality_rules.evaluate_quality(docs).filter(~F.col("kept"))
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents classified as low quality.

    The model is trained on the original labelled corpus, since the rules leave few low-quality
    examples in `docs`. Null text is scored as an empty string.
    """
    corpus = Corpus(spark, sf_dir)
    model = quality_classifier.train_classifier(corpus.documents(), corpus.labels())
    return quality_classifier.filter_by_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Ties on `doc_id` are broken by the smallest `text`.
    """
    clusters = simhash.find_near_duplicates(docs)
    duplicates = clusters.filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return deduplicate_by_id(exclude_documents(docs, duplicates))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its tokens, to a training sequence.

    Null or empty text yields only the end-of-document token. Text longer than a sequence is split.
    """
    tokenizer = BytePairs.from_json(get_tokenizer_path(MODEL_FILE))
    packed = packing.pack_pieces(
        packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT)
    )
    return packed.withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output between stages."""
    docs = Corpus(spark, sf_dir).documents()
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
