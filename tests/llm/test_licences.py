"""Tests for licence scanning, using synthetic notices and SPDX tags."""

import pytest

from askmill.llm import duckdb_sql, jobs
from askmill.llm.licences import evaluate, scan_licences
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_rows, collect_rows

NOTICES = [
    "CC-BY cc\nby CC BY-NC; ALL RIGHTS... reserved",
    "acc by, cc bye, écc by, small rights reserved, general public licensed",
    "The GNU Lesser General Public License",
    "/* SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT) */\né # spdx-license-identifier: CC0-1.0 as of today",
    "SPDX-License-Identifier:\nMIT",
]


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("mit or gpl-3.0-only and cc-by-nc-sa-4.0", "cc-by-nc gpl mit", 0.2),
        ("(mit or gpl-3.0-or-later) and cc-by-nc-4.0", "cc-by-nc gpl mit", 0.8),
        ("mit and gpl-2.0+ or lgpl-2.1", "gpl lgpl mit", 0.4),
        ("mit and gpl-2.0 with classpath-exception-2.0", "gpl mit", 0.4),
        ("licenseref-own and apache-2.0", "apache unknown", 1.0),
        ("(" * 5000 + "0bsd" + ")" * 5000, "0bsd", 0.0),
    ],
    ids=["and before or", "brackets", "left to right", "exception", "unlisted", "deep"],
)
def test_expressions_follow_operator_precedence(expression, labels, restriction):
    assert evaluate(f" {expression}) or prose") == (
        expression,
        set(labels.split()),
        restriction,
    )


@pytest.mark.parametrize(
    "expression", ["", "mit or", "(mit", "and mit", "()", "mit or or gpl"]
)
def test_malformed_expression_is_unknown_and_fully_restricted(expression):
    assert evaluate(expression) == ("", {"unknown"}, 1.0)


def test_scan_reports_positions_labels_and_restriction_scores(spark):
    rows = sorted(scan_licences(documents(spark, enumerate(NOTICES))).collect())
    assert [(word_index, label) for word_index, _, label in rows[0].notices] == [
        (0, "cc-by"),
        (2, "cc-by"),
        (4, "cc-by"),
        (4, "cc-by-nc"),
        (7, "reserved"),
    ]
    assert rows[3].tags == [(0, "(cc-by-nc-4.0 or mit)", 0.2), (11, "cc0-1.0", 0.0)]
    assert [(" ".join(row.labels), row.restriction) for row in rows] == [
        ("cc-by cc-by-nc reserved", 1.0),
        ("", 0.0),
        ("gpl lgpl", 0.4),
        ("cc-by cc-by-nc cc0 mit", 0.2),
        ("unknown", 1.0),
    ]


def test_edge_case_rows_have_no_notices(odd_docs, no_docs):
    result_df = scan_licences(odd_docs).selectExpr(
        "doc_id", "size(notices) + size(tags) + size(labels)", "restriction"
    )
    assert_rows(result_df, [(doc_id, 0, 0.0) for doc_id, *_ in EDGE_CASE_ROWS])
    assert collect_rows(scan_licences(no_docs)) == []


def test_licence_notices_job_matches_sql(spark, sample_folder, tmp_path):
    texts = NOTICES + [text for _, text, _ in EDGE_CASE_ROWS]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for folder in (sample_folder, str(tmp_path)):
        report_df = jobs.licence_notices(spark, folder)
        assert_matches_sql(
            report_df.drop("labels", "score"), duckdb_sql.BASE_LICENCE_NOTICES, folder
        )
        for base_labels, labels, score in collect_rows(
            report_df.select("base_labels", "labels", "score")
        ):
            assert (
                set(base_labels.split(",")) <= {"", *labels.split(",")}
                and 0 <= score <= 1
            )
