"""Document filtering and deduplication that avoid shuffling text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import broadcast_if_small, materialize_lookup_table
from clickledger.session import materialize


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `rejected`, using a null-safe anti join."""
    return _join_on_doc_id(
        documents, materialize_lookup_table(rejected.select("doc_id")), "left_anti"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, with the minimum `text`. Only duplicates are regrouped."""
    dup_ids = materialize(
        documents.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if dup_ids.isEmpty():
        return documents
    dup_ids = broadcast_if_small(dup_ids)
    min_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit("")))
    deduped = (
        _join_on_doc_id(documents, dup_ids, "left_semi")
        .groupBy("doc_id")
        .agg(min_row.alias("row"))
    )
    return _join_on_doc_id(documents, dup_ids, "left_anti").union(
        deduped.select("row.*")
    )


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)
