"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Implements Babenko and Lempitsky, "The Inverted Multi-Index" (2012). The two halves of a vector are
quantised separately, and each pair of centroids defines a cell. A query probes cells in order of
summed distance until it has collected enough candidates, which are then reranked exactly. The
candidate count (search depth) is calibrated against brute force, so the search adapts to the data.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.functions.batches import ragged_range
from casewise.llm import vectors
from casewise.llm.arrays import to_list_array, run_length_encode
from casewise.llm.corpus import bounded_sample
from casewise.llm.spreading import ShardLayout, explode_parts, num_parts_for
from casewise.operators.joins import lookup_join
from casewise.storage import Folder, create_local_dataframe, materialize

ENTRIES_PER_CELL = 16
KMEANS_ITERATIONS = 12

# Caps the cell size table, which is sent to every task, at about a million values.
MAX_CENTROIDS = 1024

# Number of points compared against all centroids in one batch.
POINT_BATCH_SIZE = 4096

_CELL_LAYOUT_SCHEMA = (
    "codebooks array<array<array<double>>>, sizes array<bigint>, shard_entries bigint"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with two equally sized codebooks, one for each half of a vector."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "Quantizer":
        first, second = (
            _kmeans(half, centroids) for half in np.array_split(sample, 2, axis=1)
        )
        return cls((first, second))

    @property
    def centroids(self) -> int:
        return len(self.codebooks[0])

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells_of(self, matrix: np.ndarray) -> np.ndarray:
        first, second = map(
            _nearest_centroids, np.array_split(matrix, 2, axis=1), self.codebooks
        )
        return first * self.centroids + second

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the negated inner products of each half of the query with its centroids."""
        halves = np.array_split(query, 2)
        return [
            -(codebook @ half)
            for codebook, half in zip(self.codebooks, halves, strict=True)
        ]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the search frontier."""
        first, second = (
            sorted(zip(distances.tolist(), range(self.centroids), strict=True))
            for distances in self.distances(query)
        )
        size = self.centroids
        frontier = [(first[0][0] + second[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield first[row][1] * size + second[column][1]
            if column == 0 and row + 1 < size:
                heapq.heappush(frontier, (first[row + 1][0] + second[0][0], row + 1, 0))
            if column + 1 < size:
                heapq.heappush(
                    frontier, (first[row][0] + second[column + 1][0], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index whose ``entries`` hold each valid row with its ``cell`` and ``shard``.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component,
    are dropped from both entries and queries. Shorter vectors are zero-padded. Duplicate entries
    are returned once per occurrence, while duplicate queries are deduplicated.
    """

    quantizer: Quantizer
    layout: ShardLayout
    entries: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_components: int = 1 << 21,
        shard_components: int = vectors.SHARD_COMPONENTS,
    ) -> "MultiIndex":
        """Fit centroids on a sample of at most ``sample_components`` values and index every row."""
        df = _filter_valid_vectors(df)
        row_count, dim = vectors.get_count_and_dimension(df)
        sample = bounded_sample(
            df, "vec_id", num_parts_for(sample_components, dim)
        ).toArrow()
        num_centroids = min(
            math.isqrt(row_count // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        quantizer = Quantizer.fit(
            vectors.to_padded_matrix(sample["embedding"], dim), num_centroids
        )

        @F.arrow_udf("bigint")
        def assign_cell(embedding: pa.Array) -> pa.Array:
            return pa.array(
                quantizer.cells_of(vectors.to_padded_matrix(embedding, dim))
            )

        entries = materialize(df.withColumn("cell", assign_cell("embedding")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(quantizer.centroids**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = ShardLayout.of(cell_sizes, num_parts_for(shard_components, dim))

        @F.arrow_udf("bigint")
        def assign_shard(cell: pa.Array, row_hash: pa.Array) -> pa.Array:
            return pa.array(layout.shard_of(cell.to_numpy(), row_hash.to_numpy()))

        shard = assign_shard("cell", F.xxhash64("vec_id", "embedding"))
        return cls(quantizer, layout, entries.withColumn("shard", shard))

    def save(self, folder: Folder) -> None:
        """Write the ``entries`` and ``cells`` tables so that later jobs can search the index."""
        codebooks = [codebook.tolist() for codebook in self.quantizer.codebooks]
        row = codebooks, self.layout.sizes, self.layout.capacity
        cells = create_local_dataframe(folder.spark, [row], _CELL_LAYOUT_SCHEMA)
        folder.write_all(entries=self.entries, cells=cells)

    @classmethod
    def load(cls, folder: Folder) -> "MultiIndex":
        codebooks, cell_sizes, shard_entries = (
            (folder / "cells").read(_CELL_LAYOUT_SCHEMA).first()
        )
        layout = ShardLayout.of(np.array(cell_sizes), shard_entries)
        return cls(
            Quantizer(tuple(map(np.array, codebooks))),
            layout,
            (folder / "entries").read(),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        depth: int,
        block_queries: int = vectors.BLOCK_QUERIES,
    ) -> DataFrame:
        """Return each query's top ``k`` of at least ``depth`` candidates from its nearest cells.

        A query is routed only to the shards that hold its cells. The result has ``query_id``, a
        1-based ``rank``, ``vec_id`` and the exact inner product as ``score``. Ties are broken by
        ascending id, and a query's own id is excluded from its results.
        """
        quantizer, layout, depth = self.quantizer, self.layout, max(depth, k + 1)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = vectors.to_padded_matrix(batch["embedding"], quantizer.width)
                for row, query in enumerate(matrix):
                    shards, cells = _cells_by_shard(
                        quantizer.traverse(query), layout, depth
                    )
                    replicas = batch.take(np.full(len(shards), row))
                    yield replicas.append_column("shard", shards).append_column(
                        "cells", cells
                    )

        schema = (
            "vec_id bigint, embedding array<double>, shard bigint, cells array<int>"
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        valid_queries = self._asked(queries)
        num_partitions = max(
            parallelism, num_parts_for(valid_queries.count(), block_queries)
        )
        probes = materialize(
            valid_queries.repartition(num_partitions, "vec_id").mapInArrow(
                route_queries, schema
            )
        )
        num_blocks = F.ceil(F.count("*") / block_queries).alias("blocks")
        blocks_per_shard = materialize(probes.groupBy("shard").agg(num_blocks))
        probed_entries = lookup_join(
            self.entries, blocks_per_shard, "shard", "vec_id"
        ).filter("blocks > 0")
        return self._rerank(
            lookup_join(probes, blocks_per_shard, "shard", "vec_id"), probed_entries, k
        )

    def scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Search all entries by brute force, with the same output format as :meth:`search`."""
        valid_queries = self._asked(queries)
        num_blocks = F.lit(num_parts_for(valid_queries.count(), vectors.BLOCK_QUERIES))
        probes = valid_queries.withColumns(
            {"shard": explode_parts(self.layout.shards), "blocks": num_blocks}
        )
        return self._rerank(probes, self.entries.withColumn("blocks", num_blocks), k)

    def depth_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample: int = 256
    ) -> int:
        """Estimate the search depth needed to reach ``recall``, using up to ``sample`` queries."""
        query_sample = materialize(
            bounded_sample(self._asked(queries), "vec_id", sample)
        )
        ground_truth = F.broadcast(self.scan(query_sample, k))
        true_cells_df = (
            self.entries.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
        )
        true_cells = dict(true_cells_df.collect())
        query_sample = query_sample.toArrow()
        matrix = vectors.to_padded_matrix(
            query_sample["embedding"], self.quantizer.width
        )
        depths = [0]
        for query_id, query in zip(
            query_sample["vec_id"].to_pylist(), matrix, strict=True
        ):
            cell_distances = np.add.outer(*self.quantizer.distances(query)).ravel()
            for cell in true_cells.get(query_id, []):
                num_candidates = self.layout.sizes[
                    cell_distances <= cell_distances[cell]
                ].sum()
                depths.append(num_candidates - self.layout.sizes[cell] + 1)
        depth = int(np.quantile(depths, recall, method="higher"))
        log.info(
            "recall %.2f takes %d of %d entries", recall, depth, self.layout.sizes.sum()
        )
        return depth

    def _asked(self, queries: DataFrame) -> DataFrame:
        return vectors.deduplicate_queries(
            _filter_valid_vectors(queries), self.quantizer.width
        )

    def _rerank(self, probes: DataFrame, entries: DataFrame, k: int) -> DataFrame:
        dim = self.quantizer.width
        num_cells = len(self.layout.sizes)

        def search_tile(
            block: pa.Table, shard: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            return _rerank_tile(block, shard.sort_by("cell"), dim, num_cells, k)

        return vectors.search_tiles(probes, entries, search_tile, k, "double")


def approximate_top_k(
    df: DataFrame, queries: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Build an index, calibrate the search depth for the target recall, and run the search."""
    index = MultiIndex.build(df)
    return index.search(queries, k, index.depth_for_recall(queries, k, recall))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return vectors.filter_finite_vectors(df).filter(
        F.exists("embedding", lambda value: value != 0)
    )


def _cells_by_shard(
    cells_by_distance: Iterator[int], layout: ShardLayout, depth: int
) -> tuple[pa.Array, pa.Array]:
    """Select whole cells covering ``depth`` entries; return their shards and the cells in each."""
    cells = []
    for cell in cells_by_distance:
        if size := layout.sizes.item(cell):
            cells.append(cell)
            depth -= size
        if depth <= 0:
            break
    cells = np.sort(np.array(cells, np.int32))
    first_shards, shard_counts = layout.shards_holding(cells)
    shards, cells_per_shard = run_length_encode(
        ragged_range(first_shards, shard_counts)
    )
    return pa.array(shards), to_list_array(
        np.repeat(cells, shard_counts), cells_per_shard
    )


def _rerank_tile(
    block: pa.Table, shard: pa.Table, dim: int, num_cells: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's top ``k`` in its ``cells``, or in the whole shard without that column."""
    ids = shard["vec_id"].to_numpy()
    matrix = vectors.to_padded_matrix(shard["embedding"], dim)
    cell_sizes = np.bincount(shard["cell"].to_numpy(), minlength=num_cells)
    cell_offsets = np.cumsum(cell_sizes) - cell_sizes
    tolerance = 4 * dim * np.finfo(float).eps * np.abs(matrix).max(axis=0)
    query_ids = block["vec_id"].to_numpy()
    for row, query in enumerate(vectors.to_padded_matrix(block["embedding"], dim)):
        cells = (
            block["cells"][row].values.to_numpy()
            if "cells" in block.column_names
            else ...
        )
        candidates = ragged_range(cell_offsets[cells], cell_sizes[cells])
        candidates = candidates[ids[candidates] != query_ids[row]]
        if len(candidates) > k:
            # Matrix multiplication can round identical rows differently, so use it only to prefilter.
            approx_scores = matrix.take(candidates, axis=0) @ query
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - tolerance @ np.abs(query)
            ]
        yield vectors.select_top_k(
            ids[candidates], np.cumsum(matrix[candidates] * query, axis=1)[:, -1], k
        )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, num_parts_for(len(points), POINT_BATCH_SIZE))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with distinct points. Empty clusters keep their centroid."""
    centroids = np.zeros((num_clusters, points.shape[1]))
    initial_points = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_clusters
    ]
    centroids[: len(initial_points)] = initial_points
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=num_clusters)
        sums = np.stack(
            [np.bincount(labels, column, num_clusters) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
