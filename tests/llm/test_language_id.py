import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from clickledger.llm import queries, ragged
from clickledger.llm.language_id import identify_languages, train_profiles, viterbi
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic languages. The first two share a script and most letters.
ALPHABETS = {
    "north": "aeinorst",
    "south": "aeiolumt",
    "east": "аеинорст",
    "far": "日本語文字中国",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_prose(n, 150, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(1, None, "north"), (None, "12 34", "digits"), (2, "αβγ", None)]
    return train_profiles(with_conflicting_columns(make_df(spark, rows)))


def test_viterbi_finds_optimal_path():
    def score_path(scores, labels):
        num_switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(row[label] for row, label in zip(scores, labels, strict=True))
            - 0.8 * num_switches
        )

    offsets = ragged.lengths_to_offsets([3, 0, 7, 1, 7, 5, 0] * 3)
    scores = np.random.default_rng(0).normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, 0.8)
    for start, end in pairwise(offsets):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], labels[start:end]) == pytest.approx(
            best_score
        )


def test_detects_spans_in_mixed_language_text(spark, profiles):
    segments = [("north", 30), ("south", 80), ("east", 1), ("north", 20), ("far", 4)]
    texts = [
        f"{generate_prose(100 + n, num_words, ALPHABETS[lang])} 😀 "
        for n, (lang, num_words) in enumerate(segments)
    ]
    (row,) = identify_languages(
        make_df(spark, [(1, "".join(texts))]), profiles
    ).collect()
    assert [span.lang for span in row.spans] == [lang for lang, _ in segments]
    assert np.allclose(
        [span.end for span in row.spans], np.cumsum(list(map(len, texts))), atol=8
    )
    assert row.lang_pred == "south" and 0.5 < row.score < 0.7


def test_single_foreign_word_in_same_script_does_not_split_span(spark, profiles):
    text = f"{generate_prose(100, 30)} lumulumlu {generate_prose(101, 30).upper()}"
    (row,) = identify_languages(make_df(spark, [(1, text)]), profiles).collect()
    assert row.spans == [(0, len(text), "north")] and row.score > 0.99


def test_edge_case_documents(spark, profiles):
    rows = [*EDGE_CASE_ROWS, (30, "12 + 3 = 15 😀"), (31, "\u0301\u0301"), (32, "αβγ")]
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, rows)), profiles
    ).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                row.doc_id == doc_id
                and row.lang_pred in ALPHABETS
                and 0 < row.score <= 1
            )
            starts, ends, _ = zip(*row.spans, strict=True)
            assert (*starts, len(text)) == (0, *ends)
        else:
            assert row == (doc_id, "und", 0, [])


def test_empty_input_and_too_many_languages(spark, no_documents, profiles):
    assert identify_languages(no_documents, profiles).isEmpty()
    documents = make_df(spark, [(1, "word"), (2, "")])
    untrained_predictions = identify_languages(documents, train_profiles(no_documents))
    assert_rows(untrained_predictions.select("lang_pred"), [("und",), ("und",)])
    with pytest.raises(ValueError, match="more than 1"):
        train_profiles(
            make_df(spark, [(1, "a", "en"), (2, "b", "de")]), max_languages=1
        )


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    predictions = queries.document_languages(spark, corpus.folder)
    rows = predictions.join(corpus.documents(), "doc_id").collect()
    assert len(rows) == corpus.documents().count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
