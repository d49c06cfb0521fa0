"""What the vector searches share: usable vectors, pairing queries with shards, merging answers."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.spreading import every_part, hashed_into

# A task holds one shard of about this many components, and one block of queries.
SHARD_COMPONENTS = 1 << 20
BLOCK_QUERIES = 1024

# For each query of a block, the ids and the scores of its best rows in one shard.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def finite_vectors(rows: DataFrame, keep_floats: bool = False) -> DataFrame:
    """``vec_id`` and ``embedding`` in doubles, for rows with an id and only finite components.

    With ``keep_floats``, vectors of floats stay as they are, which is half as much to move.
    """
    vectors = rows.select(F.col("vec_id").cast("bigint"), "embedding")
    _, stored_type = vectors.dtypes[-1]
    if not (keep_floats and stored_type == "array<float>"):
        vectors = vectors.withColumn(
            "embedding", F.col("embedding").cast("array<double>")
        )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors, and the length of the longest, counted as at least 2."""
    rows, longest = vectors.select(F.count("*"), F.max(F.size("embedding"))).first()
    return rows, max(longest or 0, 2)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, padded with zeros."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def best_of(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` highest scores, best first, ties to the smaller id."""
    if len(scores) > k:
        contenders = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids, scores = ids[contenders], scores[contenders]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_tiles(
    queries: DataFrame, entries: DataFrame, search: TileSearch, k: int, score_type: str
) -> DataFrame:
    """Search each block of queries in each shard, and merge the answers of each query.

    Both tables have a ``shard`` and the number of ``blocks`` into which that shard's queries are
    dealt. The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def answer(block: pa.Table, shard: pa.Table) -> pa.Table:
        answers = list(search(block, shard)) if len(block) and len(shard) else []
        arrow_type = pa.float64() if score_type == "double" else pa.int64()
        return pa.table(
            {
                "query_id": block["vec_id"][: len(answers)],
                "vec_id": pa.array([ids for ids, _ in answers], pa.list_(pa.int64())),
                "score": pa.array(
                    [scores for _, scores in answers], pa.list_(arrow_type)
                ),
            }
        )

    def tiles(rows: DataFrame, block: Column):
        # New aliases keep the two sides apart if they stem from one table.
        own = rows.select(*(F.col(name).alias(name) for name in rows.columns))
        return own.withColumn("block", block).drop("blocks").groupBy("shard", "block")

    blocks = F.col("blocks")
    paired = tiles(queries, hashed_into(blocks, "vec_id")).cogroup(
        tiles(entries, every_part(blocks))
    )
    schema = f"query_id bigint, vec_id array<bigint>, score array<{score_type}>"
    found = paired.applyInArrow(answer, schema).select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(best_first).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)


def one_query_per_id(queries: DataFrame, width: int) -> DataFrame:
    """Queries without the components that no row has. Of one id, the greatest vector counts."""
    embedding = F.max(F.slice("embedding", 1, width)).alias("embedding")
    return queries.groupBy("vec_id").agg(embedding)
