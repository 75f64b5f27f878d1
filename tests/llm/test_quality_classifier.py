import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm import queries
from clickledger.llm.quality_classifier import (
    dual_coordinate_descent,
    filter_by_quality,
    ngram_indicators,
    score_documents,
    train_classifier,
)
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_text(seed):
    """Generate plain prose, appending a synthetic advertisement for odd seeds."""
    return f"{generate_prose(seed, 60)} {generate_prose(seed, 20 * (seed % 2), 'zyxw')}"


@pytest.fixture(scope="module")
def labelled(spark):
    documents = make_df(
        spark, [(n, generate_text(n)) for n in range(100, 400)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [(None, 1), (0, None), (1, 7), (3, 1), (3, 0), (14, 1), (999, 0)]
    labels = make_df(
        spark,
        [(n, 1 - n % 2) for n in range(100, 400)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return with_conflicting_columns(documents), with_conflicting_columns(labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_classifier(*labelled, feature_bits=16)


def test_ngram_indicators_are_distinct_and_respect_document_boundaries():
    _, offsets = ngram_indicators(pa.array(["a b a b", "", "b", "c!? a"]), 20)
    assert np.diff(offsets).tolist() == [4, 0, 1, 5]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 4)).astype(np.float32)
    labels = np.sign(points[:, 0] + 0.5 + rng.normal(0, 0.7, 60))
    rows = [(np.arange(4), point) for point in points]
    weights, bias = dual_coordinate_descent(rows, labels, 4, cost=0.1, tolerance=1e-4)

    def loss(params):
        margins = labels * (points @ params[:4] + params[4])
        return params @ params / 2 + 0.1 * np.maximum(0, 1 - margins).sum()

    fitted_params = np.append(weights, bias)
    assert (
        loss(fitted_params)
        <= min(map(loss, fitted_params + rng.normal(0, 0.02, (500, 5)))) + 1e-4
    )


def test_classifies_unseen_documents(spark, model):
    scored = score_documents(
        make_df(spark, [(n, generate_text(n)) for n in range(500, 700)]), model
    )
    assert (
        np.mean([row.predicted == 1 - row.doc_id % 2 for row in scored.collect()])
        >= 0.97
    )


def test_filters_each_row_by_its_text_without_shuffle(spark, model):
    rows = [(n // 2, generate_text(n)) for n in range(500, 540)] + EDGE_CASE_ROWS
    documents = with_conflicting_columns(make_df(spark, rows))
    rows_with_scores = zip(
        documents.collect(), score_documents(documents, model).collect(), strict=True
    )
    expected = [row for row, scored in rows_with_scores if scored.predicted]
    filtered = filter_by_quality(documents, model)
    assert 0 < len(expected) < len(rows)
    assert_rows(filtered, expected)
    assert "Exchange" not in filtered._jdf.queryExecution().executedPlan().toString()


def test_ratios_use_all_rows_regardless_of_sample_size(labelled, model):
    sampled_model = train_classifier(
        *labelled, feature_bits=16, max_rows=40, max_entries=3000
    )
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert (
        0
        < np.count_nonzero(sampled_model.weights)
        <= 3000
        < np.count_nonzero(model.weights)
    )


def test_scores_all_edge_case_documents(odd_documents, no_documents, model):
    scored = score_documents(odd_documents, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert scored[0].score == scored[1].score == scored[2].score
    assert score_documents(no_documents, model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(4, 1)], 1.0), ([(4, 0)], 0.0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, odd_documents, labels, score):
    constant_model = train_classifier(
        odd_documents, make_df(spark, labels, LABEL_SCHEMA), feature_bits=8
    )
    assert_rows(
        score_documents(odd_documents, constant_model).select("score").distinct(),
        [(score,)],
    )


def test_query_is_accurate_on_held_out_labels(spark, corpus):
    scored = queries.quality_scores(spark, corpus.folder).join(
        corpus.labels(), "doc_id", "left"
    )
    rows = scored.collect()
    assert len(rows) == corpus.documents().count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
