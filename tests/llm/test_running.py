"""Tests for running the operators from the command line and under executor loss."""

import pytest

from clickledger.llm import __main__ as command_line
from clickledger.llm import queries
from clickledger.sources.tables import Table
from tests.comparing import assert_rows
from tests.losses import losing_executors


def test_cli_writes_output_table(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["chat_windows", corpus.folder, "--output", str(tmp_path)])
    output_ids = Table(spark, tmp_path).read().select("conv_id").distinct()
    assert_rows(
        output_ids, corpus.conversations().select("conv_id").distinct().collect()
    )


@pytest.mark.parametrize("query", [queries.simhash_components, queries.packed_pieces])
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus, query):
    expected = query(spark, corpus.folder).collect()
    with losing_executors(spark):
        assert_rows(query(spark, corpus.folder), expected)
