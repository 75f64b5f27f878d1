"""`python -m clickledger.llm QUERY CORPUS`: run a named query on a corpus directory."""

import argparse
from collections.abc import Sequence

from clickledger.llm import queries
from clickledger.plans.adhoc import show_or_store
from clickledger.session import build_session, scratch_space

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.document_languages,
        queries.license_labels,
        queries.simhash_components,
        queries.embedding_components,
        queries.token_round_trip,
        queries.chat_windows,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, then print its first rows or store the full result."""
    parser = argparse.ArgumentParser(
        "clickledger.llm", description="Training data on Spark."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "--output", help="store the result as a table instead of printing"
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    with scratch_space(spark):
        show_or_store(
            QUERIES[arguments.query](spark, arguments.corpus), arguments.output
        )


if __name__ == "__main__":
    main()
