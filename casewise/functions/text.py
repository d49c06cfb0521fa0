"""Normalization of free-text symptoms and column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symptom_text() -> Column:
    """Lowercase ``symptom_text`` and trim surrounding spaces. Other whitespace is preserved."""
    return F.expr("lower(trim(symptom_text))")


def plain_name(name: str) -> str:
    """Replace every character except ASCII letters and digits with an underscore."""
    return re.sub(r"[^A-Za-z0-9]", "_", name)


def make_unique_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Sanitize column names, appending underscores to resolve case-insensitive collisions."""
    seen = {"", *(name.lower() for name in reserved)}
    unique_names = []
    for name in map(plain_name, names):
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
