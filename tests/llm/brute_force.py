"""Single-machine reference implementations for verifying the operators on small tables."""

import math
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    records = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def top_k(rows, k: int, convert=float, keep_zero: bool = True) -> list[tuple]:
    """Return the top-k neighbours by inner product for each vector whose ID is a multiple of 20."""
    valid_rows = [
        (vec_id, [convert(value) for value in vector])
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
        if all(value is not None and math.isfinite(value) for value in vector)
        if keep_zero or any(vector)
    ]
    dim = max((len(vector) for _, vector in valid_rows), default=0)
    matrix = np.array([vector + [0] * (dim - len(vector)) for _, vector in valid_rows])
    results = []
    for query_id, query in {
        key: row for (key, _), row in zip(valid_rows, matrix)
    }.items():
        if query_id % 20 == 0:
            scores = np.cumsum(matrix * query, axis=1)[:, -1].tolist()
            candidates = [
                (-score, key)
                for (key, _), score in zip(valid_rows, scores)
                if key != query_id
            ]
            ranked = enumerate(sorted(candidates)[:k], start=1)
            results += [(query_id, rank, key, -score) for rank, (score, key) in ranked]
    return results
