from itertools import cycle

import pytest

import corpus_pipeline
from clickledger.llm.selection import deduplicate_by_id, exclude_documents
from clickledger.operators import skew
from clickledger.session import changed_settings, materialize
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_df, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, corpus):
    high_quality = corpus.documents().join(
        corpus.labels().filter("quality = 1"), "doc_id", "left_semi"
    )
    texts = sorted(
        {row.text for row in high_quality.filter("length(text) > 3000").collect()}
    )
    clean = [(100 + n, text) for n, text in enumerate(texts[::10])]
    # Add deliberately corrupted and duplicated texts, plus edge-case rows too short to pass the filters.
    symbols = cycle(["$$$", "###", "&&&", "***", "%%%"])
    corrupted = (200, " ".join(word + next(symbols) for word in texts[1].split()))
    duplicates = [(201, clean[0][1].replace(" ", "  ")), clean[1], (None, clean[2][1])]
    too_short = [row for row in EDGE_CASE_ROWS[:11] if row[0] is not None]
    docs = with_conflicting_columns(
        make_df(spark, [*clean, corrupted, *duplicates, *too_short])
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = [[*clean, corrupted, *duplicates], [*clean, *duplicates], clean]
    for (_, stage), expected in zip(filters, expected_by_stage, strict=True):
        filtered = materialize(stage(spark, docs, corpus.folder))
        assert filtered.dtypes == docs.dtypes
        assert_rows(filtered.select("doc_id", "text"), expected)
        docs = filtered
    packed = pack(spark, docs, corpus.folder)
    assert_rows(packed.filter("piece = 0").select("doc_id"), [row[:1] for row in clean])


def test_every_stage_handles_empty_input(spark, corpus, no_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, corpus.folder).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 25])
def test_deduplicates_and_excludes_by_id(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "d"),
        (3, "e"),
    ]
    df = make_df(spark, rows).select("doc_id", "text")
    assert_rows(deduplicate_by_id(df), [(1, "a"), (2, None), (None, "c"), (3, "e")])
    assert_rows(
        exclude_documents(df, df.filter("text IN ('a', 'c')")),
        [(2, None), (2, None), (3, "e")],
    )


def test_exclusion_avoids_sort_when_rejected_ids_exceed_broadcast_limit(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    documents = corpus.documents()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = exclude_documents(documents, documents.filter("length(text) < 500"))
        assert_rows(filtered, documents.filter("length(text) >= 500").collect())
    final_plan = (
        filtered._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "ShuffledHashJoin" in final_plan and "Sort" not in final_plan


def test_end_to_end_run_retains_high_quality_documents(spark, corpus):
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus.folder).collect()
    }
    documents = corpus.documents().join(corpus.labels(), "doc_id", "left").collect()
    texts = [row.text for row in documents if row.doc_id in retained_ids]
    high_quality_texts = {
        row.text
        for row in documents
        if row.quality == 1 and len(row.text.split()) >= 20
    }
    assert len(texts) == len(set(texts))
    assert len(high_quality_texts & set(texts)) >= 0.98 * len(high_quality_texts)
    assert not any(row.quality == 0 and row.doc_id in retained_ids for row in documents)
