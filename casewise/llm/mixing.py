"""Mix sources by target weight into shuffled shards, using only DataFrame operations.

Each source's documents are concatenated in random order and repeated across epochs, forming a
stream that ends at the source's target word count. The stream is split into blocks. A splitting
tree assigns each shard a contiguous range of draws from each source, a permutation maps draws to
blocks, and documents are then shuffled within each shard.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array
from casewise.llm.corpus import to_keyed_rows, row_key, text_or_empty
from casewise.llm.splitting_tree import split_quotas
from casewise.llm.spreading import explode_parts, num_parts_for, get_shuffle_partitions
from casewise.storage import create_local_dataframe, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A prime larger than any quota, so multiplying by it modulo the quota permutes the blocks.
PERMUTING_PRIME = 2_870_177_450_012_600_261

# The gap at the end of a stream is filled from one candidate per size class, a few hundred at most.
CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class MixRecipe:
    """Source weights, word budget and shard layout for a data mix.

    ``weights`` maps sources (``None`` for the null source) to weights; unlisted sources get 0. If
    it is a sequence, it is cycled over the sources in code point order, nulls last. A total of
    ``budget`` times the corpus word count is allocated by weight. Each source is capped at
    ``max_epochs`` times its own word count; any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 1024
    min_shards: int = 8
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError(
                "give at least one weight, and no negative weight or budget"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks, self.min_shards)
            < 1
        ):
            raise ValueError(
                "epochs, block words, shard blocks and shards must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """Document metadata and shard assignments for a mix, without the text.

    ``documents`` lists each ``row_key`` with its ``source``, ``size`` in words, input row count
    (``repeats``), and its source's ``source_size`` and ``target``. ``placements`` has one row of
    ``row_key``, ``epoch`` and ``shard`` for each time a document is sampled.
    """

    documents: DataFrame
    placements: DataFrame


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> MixPlan:
    """Determine how many times to sample each document and assign each sample to a shard.

    Documents are never truncated. The one that would exceed the target is replaced by shorter ones,
    so a source deviates from its target by at most half a document, and usually by a few words.
    Null is treated as a separate source. Documents with no words are never sampled. Rows with the
    same id, source and text are sampled together. The plan is deterministic given rows and seed.

    A single task processes one row per source, so sources should be mixture components (thousands
    at most), not high-cardinality values such as hosts or authors.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = docs.select(row_key("source"), "source", size)
    doc_sizes = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(_total_words()).alias("source_size")
    )
    sources = materialize(with_source_targets(source_sizes, recipe))
    documents = materialize(_with_epoch_offsets(doc_sizes, sources, recipe.seed))

    block = F.floor(F.col("start") / recipe.block_words)
    streams = _build_source_streams(documents, recipe.max_epochs).withColumn(
        "block", block
    )
    # Blocks are exploded from one row, so Spark would underestimate their size and broadcast them.
    blocks = assign_blocks_to_shards(sources, recipe).hint("merge")
    placements = streams.join(blocks, ["source_no", "block"])
    return MixPlan(
        documents.drop("source_no", "words_before"),
        placements.select("row_key", "epoch", "shard"),
    )


def mix_sources(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Apply :func:`plan_mix` and return the sampled documents in reading order.

    Columns are ``shard``, ``position`` (zero-based within the shard), ``epoch`` and ``row``
    (a struct of all document columns).
    """
    sampled = to_keyed_rows(docs, "source").join(
        plan_mix(docs, recipe).placements, "row_key"
    )
    sampled = sampled.withColumn(
        "turn", F.xxhash64(F.lit(recipe.seed), "epoch", "row_key")
    )
    sort_cols = ["turn", "epoch", "row_key"]
    # Repartition and sort explicitly: Spark prunes the window if the caller drops ``position``.
    sorted_docs = sampled.repartition("shard").sortWithinPartitions("shard", *sort_cols)
    position = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_cols)) - 1
    return sorted_docs.select("shard", position.alias("position"), "epoch", "row")


def with_source_targets(source_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add ``source_no``, ``weight`` and ``target`` to a table of ``source_size`` per ``source``.

    Sources reach their cap in ascending order of words per unit weight. For each prefix of that
    order, assume its sources are capped and compute the words per unit weight left for the rest.
    The maximum of these rates is the actual allocation rate.
    """
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    numbered = source_sizes.withColumn(
        "source_no", F.row_number().over(name_window) - 1
    )
    weighted = _with_weights(numbered, recipe.weights)

    cap_window = Window.orderBy(
        F.try_divide("source_size", "weight").asc_nulls_last(), "source_no"
    )
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    word_cap = F.col("source_size") * recipe.max_epochs
    preceding_words = F.coalesce(F.sum(word_cap).over(preceding_window), F.lit(0))
    words_left = (
        F.sum("source_size").over(global_window) * recipe.budget - preceding_words
    )
    preceding_weight = F.coalesce(F.sum("weight").over(preceding_window), F.lit(0))
    weight_left = F.sum("weight").over(global_window) - preceding_weight
    rate = F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left)).otherwise(
        0
    )
    target = F.least(
        word_cap, F.col("weight") * F.max("per_weight").over(global_window)
    )
    allocations = weighted.withColumn("per_weight", rate).withColumn("target", target)
    return allocations.drop("per_weight")


def assign_blocks_to_shards(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in the stream of each ``source_no``."""
    quotas = sources.select(
        "source_no", F.ceil(F.col("target") / recipe.block_words).alias("quota")
    )
    total_blocks = quotas.select(F.sum("quota")).first()[0] or 0
    n_shards = max(recipe.min_shards, num_parts_for(total_blocks, recipe.shard_blocks))
    draw_ranges = split_quotas(quotas, total_blocks, n_shards, recipe.seed)

    draws = draw_ranges.repartition("shard").withColumn(
        "step", explode_parts(F.col("blocks"))
    )
    draw_index = (F.col("first_draw") + F.col("step")).cast("decimal(18, 0)")
    offset = F.xxhash64(F.lit(recipe.seed), "source_no")
    block = F.pmod(draw_index * PERMUTING_PRIME + offset, F.col("quota")).cast("bigint")
    return draws.select("source_no", block.alias("block"), "shard")


def _total_words() -> Column:
    return F.col("size") * F.col("repeats")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if not isinstance(weights, Mapping):
        weight_array = constant_array(map(float, weights), "double")
        return sources.withColumn(
            "weight", F.get(weight_array, F.col("source_no") % len(weights))
        )
    rows = [(name, float(weight)) for name, weight in weights.items()]
    weight_lookup = F.broadcast(
        create_local_dataframe(sources.sparkSession, rows, "name string, weight double")
    )
    joined = sources.join(
        weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
    )
    return joined.drop("name").fillna({"weight": 0.0})


def _with_epoch_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add source statistics and each document's word offset within an epoch (``words_before``).

    Documents are ordered by hash. The leading hash bits split each source into buckets with
    separate running totals, so a skewed source is never sorted in a single task.
    """
    bucket_bits = get_shuffle_partitions(doc_sizes).bit_length() + 2
    hashed = doc_sizes.withColumn("turn", F.xxhash64(F.lit(seed), "row_key"))
    bucket = F.struct("source", F.shiftright("turn", 64 - bucket_bits).alias("no"))
    hashed = hashed.withColumn("stretch", bucket)

    source_window = Window.partitionBy("stretch.source").orderBy("stretch.no")
    bucket_offsets = (
        hashed.groupBy("stretch")
        .agg(F.sum(_total_words()).alias("words"))
        .withColumn(
            "stretch_start", F.sum("words").over(source_window) - F.col("words")
        )
        .join(sources, F.col("stretch.source").eqNullSafe(F.col("source")))
        .select("stretch", "stretch_start", "source_no", "source_size", "target")
    )
    bucket_window = Window.partitionBy("stretch").orderBy("turn", "row_key")
    offset = (
        F.col("stretch_start")
        + F.sum(_total_words()).over(bucket_window)
        - _total_words()
    )
    doc_offsets = hashed.join(bucket_offsets, "stretch").withColumn(
        "words_before", offset
    )
    return doc_offsets.drop("stretch", "stretch_start", "turn")


def _build_source_streams(documents: DataFrame, max_epochs: int) -> DataFrame:
    """Return ``source_no``, ``row_key``, ``epoch`` and ``start`` for each sample of a document."""
    epoch_start = F.col("epoch") * F.col("source_size")
    doc_epochs = (
        documents.filter("size > 0")
        .withColumn("epoch", explode_parts(max_epochs))
        .withColumns(
            {"start": epoch_start + F.col("words_before"), "words": _total_words()}
        )
    )
    within_target = F.col("start") + F.col("words") <= F.col("target")
    earliest = F.min_by(F.struct("words", "start", "row_key", "epoch"), "start").alias(
        "spare"
    )
    candidates = (
        doc_epochs.filter(~within_target & (epoch_start < F.col("target")))
        .groupBy("source_no", "target", F.floor(CLASSES_PER_DOUBLING * F.log2("words")))
        .agg(earliest)
        .groupBy("source_no", "target")
        .agg(
            F.min("spare.start").alias("start"), F.collect_list("spare").alias("spares")
        )
    )
    fillers = _select_gap_fillers(F.col("spares"), gap=F.col("target") - F.col("start"))
    filler_docs = candidates.withColumn("filler", F.explode(fillers)).select(
        "source_no", "filler.row_key", "filler.epoch", "start"
    )
    return (
        doc_epochs.filter(within_target).select(filler_docs.columns).union(filler_docs)
    )


def _select_gap_fillers(candidates: Column, gap: Column) -> Column:
    """Greedily fill ``gap`` with candidates, longest first, overshooting if that gets closer."""

    def make_selection(error: Column, selected: Column) -> Column:
        return F.struct(error.alias("miss"), selected.alias("taken"))

    def make_state(under: Column, over: Column) -> Column:
        return F.struct(under.alias("under"), over.alias("over"))

    def try_candidate(acc: Column, candidate: Column) -> Column:
        under, over = acc["under"], acc["over"]
        remaining = under["miss"] - candidate["words"]
        extended = make_selection(
            F.abs(remaining), F.array_append(under["taken"], candidate)
        )
        return F.when(remaining >= 0, make_state(extended, over)).otherwise(
            make_state(under, F.least(over, extended))
        )

    def select_closest(acc: Column) -> Column:
        return F.least(acc["under"], acc["over"])["taken"]

    empty = make_selection(gap, F.slice(candidates, 1, 0))
    return F.aggregate(
        F.sort_array(candidates, asc=False),
        make_state(empty, empty),
        try_candidate,
        select_closest,
    )
