"""Allocate blocks from several sources to shards as a full shuffle would, without running one.

After a uniform shuffle of all blocks, the per-source counts in the first half of the shards follow
a multivariate hypergeometric distribution. Sampling those counts directly and recursing into each
half gives every shard its block count per source. Only counts are processed, in column expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of tree levels between repartitions. Each level doubles the number of nodes.
LEVELS_PER_STAGE = 6


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, using ``seed``.

    Uses weighted reservoir sampling: outcomes are scanned in order, and each replaces the current
    choice according to its share of the cumulative probability. By Hoeffding's bound, outcomes more
    than ``max_deviation`` from the mean have a total probability under 1e-21, which is below the
    resolution of the random numbers, so they are skipped.
    """
    mean = F.floor(draws / population * successes)
    max_deviation = F.ceil(5 * F.sqrt(F.least(successes, draws))) + 1
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, mean - max_deviation
    )
    upper_bound = F.least(successes, draws, mean + max_deviation)

    def update_choice(state: Column, outcome: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2**53
        remaining_failures = population - successes - draws + outcome
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        odds = pmf_ratio * state["share"]
        choice = F.when(uniform < state["share"], outcome).otherwise(state["choice"])
        return F.struct(choice.alias("choice"), (odds / (1 + odds)).alias("share"))

    initial_state = F.struct(lower_bound.alias("choice"), F.lit(1.0).alias("share"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_choice
    )["choice"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement from positive ``counts``."""

    def make_state(
        population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("drawn"),
            samples.alias("taken"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        category_seed = F.xxhash64(seed, F.size(state["taken"]))
        sample = hypergeometric(
            state["population"], count, state["drawn"], category_seed
        )

        def update_state(num_sampled: Column) -> Column:
            samples = F.array_append(state["taken"], num_sampled)
            return make_state(
                state["population"] - count, state["drawn"] - num_sampled, samples
            )

        # Wrap the sample in an array so that it is evaluated once despite being used twice.
        return F.transform(F.array(sample), update_state)[0]

    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)
    initial_state = make_state(total, draws, F.array().cast("array<bigint>"))
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def split_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split each ``source_no``'s block ``quota`` across shards whose sizes differ by at most one.

    Each result row has a ``shard``, a source, its ``quota`` and a range of ``blocks`` draws starting
    at ``first_draw``. A source's ranges are disjoint and together cover 0 to its quota.
    """
    draw_range = F.struct(
        "source_no",
        "quota",
        F.lit(0).cast("bigint").alias("first_draw"),
        F.col("quota").alias("blocks"),
    )
    nodes = quotas.filter("quota > 0").select(
        F.lit(0).cast("bigint").alias("shard"),
        F.lit(num_shards).cast("bigint").alias("end_shard"),
        F.sort_array(F.collect_list(draw_range)).alias("runs"),
    )
    left_quotas = _sample_left_quotas(total_blocks, num_shards, seed)
    children = _split_node()
    for level in range((num_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
        child_nodes = nodes.withColumn("to_left", left_quotas).select(
            F.inline(children)
        )
        # A single-shard node splits into an empty left child, dropped here, and a copy of itself.
        nodes = child_nodes.filter("shard < end_shard")
    return nodes.select("shard", F.inline("runs"))


def _middle_shard() -> Column:
    return F.shiftright(F.col("shard") + F.col("end_shard"), 1)


def _sample_left_quotas(total_blocks: int, num_shards: int, seed: int) -> Column:
    """Sample how many blocks from each of a node's draw ranges go to the left half of its shards."""
    blocks_per_shard, remainder = divmod(total_blocks, num_shards)

    def count_blocks_before(shard: Column) -> Column:
        return shard * blocks_per_shard + F.least(shard, F.lit(remainder))

    return multivariate_hypergeometric(
        F.col("runs.blocks"),
        count_blocks_before(_middle_shard()) - count_blocks_before(F.col("shard")),
        F.xxhash64(F.lit(seed), "shard", "end_shard"),
    )


def _split_node() -> Column:
    """Split a node into two children, dividing each draw range according to ``to_left``."""

    def get_left_range(draw_range: Column, left_blocks: Column) -> Column:
        return draw_range.withField("blocks", left_blocks)

    def get_right_range(draw_range: Column, left_blocks: Column) -> Column:
        shifted_range = draw_range.withField(
            "first_draw", draw_range["first_draw"] + left_blocks
        )
        return shifted_range.withField("blocks", draw_range["blocks"] - left_blocks)

    def make_child(
        shard: Column, end_shard: Column, split_fn: Callable[[Column, Column], Column]
    ) -> Column:
        ranges = F.filter(
            F.zip_with("runs", "to_left", split_fn),
            lambda draw_range: draw_range["blocks"] > 0,
        )
        return F.struct(
            shard.alias("shard"), end_shard.alias("end_shard"), ranges.alias("runs")
        )

    return F.array(
        make_child(F.col("shard"), _middle_shard(), get_left_range),
        make_child(_middle_shard(), F.col("end_shard"), get_right_range),
    )
