"""Small input tables for tests. All diseases, patients and malformed lines are synthetic."""

import hashlib
import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_SYMPTOMS = [f"sign_{i}" for i in range(10)]
SYMPTOMS = [
    *BASE_SYMPTOMS,
    "never",
    "regurgitation_1",
    "always",
    "twin",
    "near twin",
    "ache.level",
]

# The three fevers tie for tenth place. In UTF-8 byte order the full-width letter sorts first.
DISEASES = {
    "common": 150,
    "with, comma": 40,
    'with "quotes"': 36,
    "": 30,
    "ébra": 26,
    "ébra": 26,
    " padded ": 20,
    "COMMON": 16,
    "held out": 12,
    "\U0001f912 fever": 8,
    "ｚ fever": 8,
    "\U0001f913 fever": 8,
    "it's ${rare}\\": 2,
}

_TIME = pa.timestamp("us")
SCHEMAS = {
    "case_records": {
        "case_id": "int64",
        "disease": "string",
        **dict.fromkeys(SYMPTOMS, "int32"),
    },
    "case_lines": {
        "line_id": "int64",
        "file_name": "string",
        "line_no": "int64",
        "csv_text": "string",
    },
    "symptom_catalog": {
        "header_name": "string",
        "symptom_column": "string",
        "column_no": "int32",
    },
    "visits": {
        "visit_id": "int64",
        "clinic": "string",
        "arrived_at": _TIME,
        "disease": "string",
    },
    "symptom_reports": {
        "report_id": "int64",
        "visit_id": "int64",
        "symptom_text": "string",
        "reported_at": _TIME,
    },
    "triage_calls": {
        "call_id": "int64",
        "visit_id": "int64",
        "tool_name": "string",
        "called_at": _TIME,
        "confirmed_class": "int32",
        "called_class": "int32",
        "class_scores": pa.list_(pa.float64()),
    },
}

HEADER = ",".join(
    [
        "disease",
        *("regurgitation.1" if i == 257 else f"sign {i}" for i in range(1, 378)),
    ]
)

# Schemas in which ``case_records`` has the same columns as the CSV lines.
FULL_WIDTH_SCHEMAS = SCHEMAS | {
    "case_records": {"case_id": "int64", "disease": "string"}
    | dict.fromkeys(HEADER.replace(" ", "_").replace(".", "_").split(",")[1:], "int32")
}


def write_rows(path: Path, columns, rows) -> None:
    schema = pa.schema(columns.items())
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables, parts=range(3), schemas=SCHEMAS) -> str:
    """Split each table round-robin into three Parquet part files and write those in ``parts``."""
    for name, rows in tables.items():
        for part in parts:
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_rows(path, schemas[name], rows[part::3])
    return str(output_dir)


def is_train_key(key: int) -> bool:
    return int(hashlib.md5(f"1234:{key}".encode()).hexdigest()[:8], 16) % 100 < 80


def keys(train: bool, start: int = 1):
    return (key for key in itertools.count(start) if is_train_key(key) == train)


def make_csv_line(disease: str, fields: dict[int, str], num_symptoms: int = 377) -> str:
    """Build a CSV line from values keyed by field index, defaulting other fields to 0."""
    return ",".join(
        [disease, *(fields.get(i, "0") for i in range(1, num_symptoms + 1))]
    )


def catalog():
    rows = [
        (name.replace("_", " "), name, i) for i, name in enumerate(SYMPTOMS, start=1)
    ]
    return [*reversed(rows), ("écho of sign 0", "sign_0", 1)]


def make_edge_case_tables():
    rng = random.Random(7)
    visits = _make_visits(rng)
    return {
        "case_records": _make_case_records(rng),
        "case_lines": _make_case_lines(rng),
        "symptom_catalog": catalog(),
        "visits": visits,
        "symptom_reports": _make_reports(rng, visits),
        "triage_calls": _make_triage_calls(rng),
    }


def make_single_split_tables(train: bool):
    tables = make_edge_case_tables()
    for name in ("case_records", "case_lines", "visits"):
        tables[name] = [row for row in tables[name] if is_train_key(row[0]) == train]
    return tables


def make_full_width_tables():
    """Return the edge-case tables with ``case_records`` widened to the CSV column layout."""
    tables = make_edge_case_tables()
    for row in tables["case_records"]:
        fields = {
            _symptom_field_index(i): value for i, value in enumerate(row[2:12])
        } | {257: row[13]}
        row[2:] = [fields.get(field_index, 0) for field_index in range(1, 378)]
    return tables


def _symptom_field_index(symptom_index: int) -> int:
    return 377 if symptom_index == 9 else 1 + 41 * symptom_index


def _random_symptoms(rng, disease_index: int) -> list[int]:
    rates = {disease_index % 10: 0.97, (3 * disease_index + 1) % 10: 0.6}
    return [int(rng.random() < rates.get(i, 0.1 if i else 0)) for i in range(10)]


def _random_timestamp(rng):
    if rng.random() > 0.1:
        return datetime(2024, 1, 30) + timedelta(minutes=rng.randrange(5 * 24 * 60))
    return None


def _make_case_records(rng):
    sequential_keys = itertools.count(-20)
    test_keys = keys(train=False, start=2**62)
    rows = []
    for disease_index, (disease, count) in enumerate(DISEASES.items()):
        for _ in range(count):
            symptoms = _random_symptoms(rng, disease_index)
            regurgitation = rng.choice([symptoms[2]] * 8 + [None, -1])
            level = rng.choice([0, 1, disease_index % 4, disease_index % 4])
            key = next(test_keys if disease == "held out" else sequential_keys)
            rows.append(
                [
                    key,
                    disease,
                    *symptoms,
                    0,
                    regurgitation,
                    7,
                    symptoms[1],
                    symptoms[1],
                    level,
                ]
            )
    # Make "near twin" (16) differ from "twin" in one row, with a valid "regurgitation_1" (13).
    rows[0][13], rows[0][16] = rows[0][4], 1 - rows[0][16]

    corruptions = [{1: None}, {1: None, 2: None}, {3: None}, {3: None, 13: None}]
    corruptions += [{4: -1}, {5: -1, 6: None}]
    corruptions += [{1: "only dirty", 7: None}] * 50 + [dict.fromkeys(range(1, 18))]
    for overrides in corruptions:
        rows.append(
            [
                next(sequential_keys),
                *(overrides.get(i, rows[1][i]) for i in range(1, 18)),
            ]
        )
    rng.shuffle(rows)
    return rows


def _make_case_lines(rng):
    texts = []
    for disease_index, (disease, count) in enumerate(DISEASES.items()):
        disease_field = (
            '"' + disease.replace('"', '""') + '"'
            if set(disease) & set(',"')
            else disease
        )
        for _ in range(count // 2):
            present_indices = [
                i for i, flag in enumerate(_random_symptoms(rng, disease_index)) if flag
            ]
            fields = {
                300: "0.0",
                301: "0.0",
                257: rng.choice(["0", "", "same", '"a,b"', "-1"]),
            }
            positive_values = ["1"] * 12 + [
                "1.0",
                " 1 ",
                '"1"',
                "1e0",
                "+1",
                "0.5",
                ".5",
                "2.",
            ]
            fields |= {
                _symptom_field_index(i): rng.choice(positive_values)
                for i in present_indices
            }
            texts.append(make_csv_line(disease_field, fields))
    edge_cases = [
        "",
        '""',
        " ",
        "-1",
        "-0",
        "NaN",
        "1e999",
        "Infinity",
        "1d",
        "0x1",
        "\t1",
        '"1,0"',
    ]
    edge_cases += [
        "00",
        "0.00",
        "10",
        "0.05",
        "3000000000",
        "1" + "0" * 19,
        'a"b',
        "1 2",
        ".",
    ]
    texts += [
        make_csv_line("rare", {100 + i: text}) for i, text in enumerate(edge_cases)
    ]
    texts += [
        None,
        "",
        "common",
        make_csv_line("common", {}, 376),
        make_csv_line("common", {}, 378),
    ]
    texts += [
        make_csv_line("common", {377: ""}),
        make_csv_line("common", {5: "x", 9: ""}),
        "," * 377,
    ]
    texts += [
        make_csv_line('6" rash', {}),
        make_csv_line('"open', {}),
        make_csv_line("0", {}),
        make_csv_line('""', {}),
    ]
    rng.shuffle(texts)
    lines = [
        (1, "empty.csv", 1, None),
        (2, "a.csv", 1, HEADER),
        (3, "b.csv", 1, "other,header"),
    ]
    for i, text in enumerate(texts):
        lines.append((100 + i, "a.csv" if i % 5 else "b.csv", i + 2, text))
    return lines


def _make_visits(rng):
    diseases = rng.choices(
        [*DISEASES, None, "unheard of"], [*DISEASES.values(), 60, 10], k=150
    )
    return [
        (
            visit_id,
            rng.choice(["north", "south", None]),
            _random_timestamp(rng),
            disease,
        )
        for visit_id, disease in enumerate(diseases)
    ]


def _make_reports(rng, visits):
    disease_indices = {disease: i for i, disease in enumerate(DISEASES)}
    noise = [None, "", "  ", "sign 1\t", "sign 1", "regurgitation 1", "ÉCHO of sign 0"]
    mentions = [
        (key, rng.choice([*noise, "sign 2"])) for key in [0] * 150 + [None, 9999] * 5
    ]
    for visit_id, _, _, disease in visits[:-8]:
        symptoms = _random_symptoms(
            rng, disease_indices.get(disease, rng.randrange(10))
        )
        texts = [f"sign {i}" for i, flag in enumerate(symptoms) if flag] + rng.sample(
            noise, 1
        )
        texts += [f" {texts[0].upper()} "] * rng.randrange(2)
        mentions += [(visit_id, text) for text in texts]
    reports = [
        (i, key, text, _random_timestamp(rng)) for i, (key, text) in enumerate(mentions)
    ]
    reports += rng.sample(reports, 60)
    rng.shuffle(reports)
    return reports


def _make_triage_calls(rng):
    scorers = {
        "sharp": lambda is_true_class: rng.random() + is_true_class,
        "Sharp": lambda is_true_class: 10.0
        ** (-rng.randrange(280) + 20 * is_true_class - 20),
        "coarse": lambda is_true_class: rng.choice(
            [0.0, -0.0, -1.0, 0.5 * is_true_class]
        ),
        "constant": lambda is_true_class: 0.25,
    }
    calls = []
    for call_id in range(700):
        tool = rng.choice([*scorers, "sharp"])
        actual = rng.choice([0, 0, 0, 1, 1, 2, 3, 9, 9, None, -70000, 12])
        candidates = [actual] * 6 + [0, 5, 99, 2**31 - 1, None]
        predicted = 0 if tool == "constant" else rng.choice(candidates)
        scores = [scorers[tool](i == actual) for i in range(10)]
        invalid_scores = [None, [], scores[:9], [*scores, 0.0]]
        invalid_scores += [
            [value, *scores[1:]] for value in (None, float("nan"), float("-inf"))
        ]
        scores = rng.choice(invalid_scores) if rng.random() < 0.1 else scores
        visit_id = rng.choice([1, None, *rng.choices(range(120), k=4)])
        calls.append(
            (call_id, visit_id, tool, _random_timestamp(rng), actual, predicted, scores)
        )
    noon = datetime(2024, 2, 1, 12)
    return [
        *calls,
        (700, 1, "one class", noon, 0, 1, [0.1] * 10),
        (701, 1, "one class", noon, 0, 0, [0.2] * 10),
        (702, 1, "silent", noon, 3, None, None),
    ]
