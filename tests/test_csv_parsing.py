"""Test the line parser against Python's ``csv`` module. The corrupted lines are synthetic."""

import csv
import math
import random
import re

import pytest

from casewise.operators.preparation.csv_parsing import (
    CsvLayout,
    validate_lines,
    build_line_source,
)
from casewise.sources.tables import SCHEMAS

LAYOUT = CsvLayout(tuple(f"sign_{i}" for i in range(1, 25)), ignored_fields=(9,))

LABELS = [
    "flu",
    "",
    '""',
    '"a,b"',
    '"say ""ah"""',
    '6" rash',
    "0",
    "0.0",
    " é ",
    '"0,0,0"',
    "v1.0",
]
NUMBERS = [
    "1",
    "1.0",
    "0.0",
    "00",
    "10",
    "10.0",
    "0.05",
    "0.00",
    " 2 ",
    '"3"',
    "1e2",
    "-0",
    '"0"',
]
INVALID_VALUES = ["", '""', " ", "-1", "NaN", "1e999", "n/a"]
INVALID_VALUES += ['"1,0"', '"0.0,0"', "0.0.0", "é.0", "\t1", '0"']


def random_line(rng) -> str:
    width = rng.choice([24] * 8 + [0, 23, 25])
    value_pools = rng.choices(
        [["0"], ["0.0"], NUMBERS, INVALID_VALUES], [78, 8, 11, 3], k=width
    )
    return ",".join([rng.choice(LABELS), *map(rng.choice, value_pools)])


def expected_parse_result(line: str):
    fields = next(csv.reader([line]))
    if len(fields) != 25:
        return "malformed", None, None, None
    cells = fields[1:9] + fields[10:]
    if not fields[0]:
        return "no_disease", None, None, None
    if "" in cells:
        return "missing_value", None, None, None
    is_number = [re.fullmatch(r" *-?\d+(\.\d+)?(e\d+)? *", cell) for cell in cells]
    if not all(is_number) or not all(0 <= float(cell) < math.inf for cell in cells):
        return "bad_value", None, None, None
    nonzero_features = {i: float(cell) for i, cell in enumerate(cells) if float(cell)}
    return "ok", fields[0], list(nonzero_features), list(nonzero_features.values())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [random_line(rng) for _ in range(3000)]


def make_lines_df(spark, lines):
    rows = [(i, "a.csv", i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["case_lines"])


def test_validation_matches_reference_parser_on_random_lines(spark, texts):
    validated_rows = sorted(
        validate_lines(make_lines_df(spark, texts), LAYOUT).collect()
    )

    assert len({row.verdict for row in validated_rows}) == 5
    for line, row in zip(texts, validated_rows, strict=True):
        assert (
            row.verdict,
            row.disease,
            row.feature_indices,
            row.feature_values,
        ) == expected_parse_result(line)


def test_disease_label_matches_before_and_after_parsing(spark, texts):
    source = build_line_source(make_lines_df(spark, texts), LAYOUT)

    raw_labels = dict(source.raw.select("line_id", "disease").collect())

    assert all(
        raw_labels[row.line_id] == row.disease for row in source.cases().rows.collect()
    )


def test_long_fields_are_not_truncated(spark):
    label = 'long, "name" ' * 20_000
    quoted = '"' + label.replace('"', '""') + '"'
    lines = [
        ",".join([quoted, *["0"] * 8, quoted, *["0"] * 14, "2"]),
        "flu" + ",0" * 200_000,
    ]

    valid, malformed = sorted(
        validate_lines(make_lines_df(spark, lines), LAYOUT).collect()
    )

    assert (valid.disease, valid.feature_indices, valid.feature_values) == (
        label,
        [22],
        [2.0],
    )
    assert (malformed.verdict, malformed.csv_text) == ("malformed", lines[1])


def test_header_names_are_sanitized_and_made_unique():
    layout = CsvLayout.from_header(
        'label,sore throat,"sore,throat",x.1,Disease,', ["x_1"]
    )

    assert layout.features == ("sore_throat", "sore_throat_", "Disease_", "_")
    assert layout.ignored_fields == (3,)
