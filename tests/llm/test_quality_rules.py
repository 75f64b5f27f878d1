import random
from collections import Counter

import numpy as np

from clickledger.llm import queries
from clickledger.llm.quality_rules import evaluate_quality
from clickledger.llm.robust_covariance import fit_estimates
from clickledger.llm.text_statistics import compute_text_statistics
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_df, generate_prose, split_words

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
    )


def fails_base_rules(counts):
    return counts[1] < 20 or 100 * counts[5] > 30 * counts[1]


def test_statistics_for_highly_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "é ", "a\n", " \n"], k=n % 90)) for n in range(300)
    ]
    stats = compute_text_statistics(make_df(spark, enumerate(texts))).select(
        BASE_COLUMNS
    )
    assert_rows(stats, [base_counts(*row) for row in enumerate(texts)])


def test_small_edge_case_corpus_falls_back_to_base_rules(odd_documents):
    expected = [base_counts(*row) for row in EDGE_CASE_ROWS]
    result = evaluate_quality(odd_documents).select(
        *BASE_COLUMNS, "base_failed", "kept", "distance"
    )
    assert_rows(
        result,
        [
            (*row, fails_base_rules(row), not fails_base_rules(row), None)
            for row in expected
        ],
    )


def test_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([1, 2], covariance, 2100)
    points = np.vstack([inliers, rng.normal([6, -3], 0.3, (900, 2))])
    rows = [("large", *point) for point in points.tolist()] + [("small", 0.0, 0.0)]
    vectors = make_df(spark, rows, "stratum STRING, x DOUBLE, y DOUBLE")
    (estimate,) = fit_estimates(vectors, {"x": 0.01, "y": 0.01}).collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert np.allclose(estimate.center, [1, 2], atol=0.1)
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, atol=0.15)


def test_outlier_detection_depends_on_source(spark):
    def generate_table_text(seed):
        return " | ".join(generate_prose(seed, 100).split())

    rows = [(n, generate_prose(n, 30 + 5 * n), "en", None) for n in range(200)]
    rows += [(n, generate_table_text(n), "en", "tables") for n in range(200, 260)]
    rows += [
        (300, generate_prose(300, 20_000), "en", "new"),
        (301, generate_prose(301, 100), "rare", "new"),
    ]
    outliers = [
        (400, generate_table_text(400), "en", None),
        (401, generate_prose(401, 200).upper(), "en", "new"),
    ]
    outliers += [(402, generate_prose(402, 200).replace(" ", "!!! "), None, None)]
    outliers += [
        (n, generate_prose(403, 50).upper(), "en", None) for n in range(500, 1000)
    ]
    rejected = evaluate_quality(make_df(spark, rows + outliers)).filter("NOT kept")
    assert_rows(
        rejected.select("doc_id", "base_failed"), [(row[0], False) for row in outliers]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_quality(no_documents).isEmpty()


def test_query_matches_reference_counts_and_labels(spark, corpus):
    result = queries.quality_verdicts(spark, corpus.folder)
    expected = [
        base_counts(row.doc_id, row.text) for row in corpus.documents().collect()
    ]
    assert_rows(
        result.select(*BASE_COLUMNS, "base_failed"),
        [(*row, fails_base_rules(row)) for row in expected],
    )
    labelled_rows = (
        result.filter("NOT base_failed").join(corpus.labels(), "doc_id").collect()
    )
    assert all(row.kept for row in labelled_rows if row.quality == 1)
    assert np.mean([row.kept for row in labelled_rows if row.quality == 0]) < 0.1
