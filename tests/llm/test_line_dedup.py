import random
from collections import defaultdict

import pytest

from casewise.llm import jobs, jobs_sql
from casewise.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import brute_force, made_up

FOOTER = "Subscribe to our newsletter for more of the same"


def expected_rows(rows, min_length, min_documents):
    def normalize(line):
        return brute_force.lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids - {None}, default=None)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(retained)


def test_duplicate_line_is_retained_only_for_max_doc_id(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb"),
        (2, f" {FOOTER.upper()}\r"),
        (3, f"{FOOTER}\n\n{FOOTER}"),
    ]

    result = deduplicate_lines(
        made_up.documents(spark, rows), min_documents=3
    ).collect()

    assert sorted(result) == [(1, "a\nb", 3, 1), (2, "", 1, 1), (3, rows[2][1], 3, 0)]


@pytest.mark.parametrize(("min_length", "min_documents"), [(40, 5), (0, 2)])
def test_edge_cases_and_skewed_lines_match_brute_force(
    spark, min_length, min_documents
):
    rng = random.Random(1)
    # Length is measured in code points; only A-Z and ASCII whitespace are normalized.
    edge_cases = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "\U0001f600" * 39,
        f" {FOOTER}",
        f"\v{FOOTER}\f",
    ]
    rows = [
        (
            i,
            "\n".join(
                [
                    FOOTER,
                    made_up.random_prose(rng, 12),
                    *rng.sample(edge_cases, i % 3 == 0),
                ]
            ),
        )
        for i in range(100)
    ]
    rows += [
        (None, FOOTER),
        (7, FOOTER),
        rows[8],
        (200, "\n".join(["only here " * 5] * 9)),
    ]
    rows += [
        (201, "\n".join([FOOTER, "kept"] * 20_000)),
        (202, FOOTER),
        *made_up.make_edge_case_rows(),
    ]

    result_df = deduplicate_lines(
        made_up.documents(spark, rows), min_length, min_documents
    )

    assert_same_rows(
        result_df.collect(), list(expected_rows(rows, min_length, min_documents))
    )


def test_drop_duplicate_lines_preserves_other_columns_and_null_texts(spark):
    docs_df = made_up.documents(spark, [(1, f"a\n{FOOTER}"), (2, FOOTER), (3, None)])

    result_df = drop_duplicate_lines(docs_df, min_documents=2)

    extras = ("extra",) * len(made_up.CLASHING_COLUMNS)
    assert result_df.columns == docs_df.columns
    assert sorted(result_df.collect()) == [
        (1, "a", *extras),
        (2, FOOTER, *extras),
        (3, None, *extras),
    ]


def test_report_matches_sql(spark, medium_sample):
    report_df = jobs.shared_line_report(spark, medium_sample)
    assert_matches_sql(report_df, jobs_sql.LINE_DEDUP_REPORT_SQL, medium_sample)
