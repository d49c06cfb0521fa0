"""Generators for small test corpora. All texts and vectors are synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

from casewise.storage import create_local_dataframe

# Column names the operators use internally, plus two that need quoting or escaping.
CLASHING_COLUMNS = (
    "row row_key position line lines dropped n_lines n_dropped salt copies n_rows fingerprint root "
    "component_id size count weight target shard epoch block blocks role label labels score hits "
    "n_words spans found measured start length offset row_hash cell cells rank query_id"
).split() + ["a.b", "with `tick"]

SYLLABLES = "ka lo mi nu pe ra su ti vo za bé dö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "Two Words",
    "ÉCOLE école İstanbul Kelvin STRASSE ß",
    "no break em\x85next\x1cfile\x00nul",
    "\U0001f600 emoji 漢字 é ﻿",
    "tab\tand\vvertical\fform\rreturn\r\nend ",
    "x" * 30_000,
]


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 6])))


def random_prose(rng: random.Random, n_words: int) -> str:
    sentences, remaining = [], n_words
    while remaining:
        length = min(remaining, rng.randint(5, 14))
        sentence = " ".join(random_word(rng) for _ in range(length)).capitalize()
        sentences.append(sentence + rng.choice([". ", ". ", ".\n"]))
        remaining -= length
    return "".join(sentences).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with unusual and very long texts, extreme and null IDs, and duplicate rows/IDs."""
    rng = random.Random(3)
    rows = list(enumerate(EDGE_CASE_TEXTS, start=9000))
    rows += [(2**63 - 1, random_prose(rng, 70_000)), (-(2**63), random_prose(rng, 30))]
    rows += [(None, random_prose(rng, 20)), (None, None)]
    return rows + [(9100, random_prose(rng, 40))] * 2 + [(9100, random_prose(rng, 25))]


def documents(spark, rows, schema: str = "doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_vector_df(spark, rows):
    return documents(spark, rows, "vec_id bigint, embedding array<double>")


def make_edge_case_vectors(
    count: int = 300, dim: int = 6
) -> list[tuple[int | None, list | None]]:
    """Build random vectors, a third of them identical, plus every kind of invalid row."""
    matrix = np.random.default_rng(5).normal(size=(count, dim)).round(1)
    matrix[::3] = matrix[0]
    valid = [1.0] * dim
    edge_cases = [None, [], [0.0] * dim, [2.0, -1.0]]
    edge_cases += [
        [invalid, *valid[1:]]
        for invalid in (None, float("nan"), float("inf"), float("-inf"))
    ]
    rows = list(enumerate(matrix.tolist(), start=-40))
    rows += [(10_000 + 20 * i, vector) for i, vector in enumerate(edge_cases)]
    return rows + [(None, valid), rows[20], rows[1]]
