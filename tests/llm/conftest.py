import pytest
from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.byte_pairs import BytePairs, get_tokenizer_path
from clickledger.llm.corpus import Corpus
from clickledger.llm.queries import RANKS_FILE
from tests.llm.samples import EDGE_CASE_ROWS, make_df, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, shop_dir: str) -> Corpus:
    """1,000 synthetic documents in four languages, with duplicates, junk and licence lines."""
    return Corpus(spark, shop_dir)


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary() -> BytePairs:
    return BytePairs.from_ranks(get_tokenizer_path(RANKS_FILE))
