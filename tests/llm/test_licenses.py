import re

import pytest

from clickledger.llm import queries
from clickledger.llm.license_notices import DEFAULT_TEMPLATES, LicenseTemplate
from clickledger.llm.licenses import build_index, scan_documents
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    ascii_lower,
    generate_prose,
    with_conflicting_columns,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {template.name: template.text for template in DEFAULT_TEMPLATES}


def base_columns(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def scan(spark, texts):
    documents = make_df(spark, enumerate(texts))
    return [
        row.matches
        for row in scan_documents(documents, build_index(documents)).collect()
    ]


def test_finds_all_templates_embedded_in_long_document(spark):
    (matches,) = scan(
        spark, [f" {generate_prose(0, 200)} ".join(["", *NOTICES.values()])]
    )
    assert {
        match.template for match in matches if match.coverage == 1
    } == NOTICES.keys()


def test_edited_notice_matches_unless_key_phrase_is_missing(spark):
    # The notices are altered on purpose.
    mit = NOTICES["mit notice"]
    edited, commented, missing_phrase, scrambled, lgpl = scan(
        spark,
        [
            "Intro. "
            + mit.replace("any ", "any natural or legal ").replace("merge,", ""),
            mit.upper().replace(", ", ",\n * ").removeprefix("PERMISSION"),
            mit.replace("free of charge", "for a fee"),
            " ".join(sorted(mit.split()))
            + " is hereby granted free of charge without restriction",
            NOTICES["lgpl notice"],
        ],
    )
    for (match,) in (edited, commented):
        assert match.label == "mit" and 0.9 < match.coverage < 1 and match.start <= 4
    assert missing_phrase == scrambled == []
    assert [match.template for match in lgpl] == [
        "lgpl notice",
        "general public license",
    ]


def test_index_anchors_on_words_rare_in_corpus(spark):
    template = LicenseTemplate(
        "made up", "own", "some common terms with rare words", ()
    )
    documents = make_df(spark, [(n, "some common terms with words") for n in range(50)])
    assert build_index(documents, [template]).postings[0].anchors.tolist() == [4]
    with pytest.raises(ValueError, match="not in its template"):
        build_index(
            documents,
            [LicenseTemplate("made up", "own", "some terms", ("other terms",))],
        )


def test_edge_case_documents(spark, tmp_path):
    texts = ["MIT-License, mit_license MIT\nLICENSE", "ends with mit", "license starts"]
    texts += ["the mit apache license and General  Public (License)"]
    texts += ["mit licensé", "submit license", "mit\u00a0license"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    with_conflicting_columns(make_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.license_labels(spark, str(tmp_path))
    expected = [base_columns(*row) for row in rows]
    assert_rows(result, [(*row, row[-1], float(row[2] > 0)) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []


def test_query_preserves_base_labels_and_adds_template_labels(spark, corpus):
    documents = corpus.documents().select("doc_id", "text").collect()
    result = queries.license_labels(spark, corpus.folder)
    assert_rows(
        result.drop("labels", "score"), [base_columns(*row) for row in documents]
    )
    cc_by_nc_ids = [(doc_id,) for doc_id, text in documents if "CC BY-NC 4.0" in text]
    assert cc_by_nc_ids
    assert_rows(
        result.filter("labels LIKE '%cc-by-nc%'").select("doc_id"), cc_by_nc_ids
    )
