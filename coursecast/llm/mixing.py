"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

At a sampling rate of 1.3, each document gets one copy, plus a second with probability 0.3.
Independent Bernoulli sampling would deviate randomly from the target. Instead, pairs of documents
randomly transfer expected word counts until one document's extra copy is fully included or
excluded. This preserves both inclusion probabilities and the pair's total. The undecided document
is paired with the next, first within a small group and then through a tree reduction, so a source
of any size is distributed across all tasks.

Implemented entirely in Spark SQL: no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.tables import salted_left_join, to_keyed_rows, row_key
from coursecast.operators.ranking import with_row_number, with_running_total
from coursecast.operators.tables import union_all
from coursecast.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of copies of a row generated in a single batch.
REPEAT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings for the target data mix.

    Attributes:
        weights: a mapping from source name to weight, with unlisted sources defaulting to zero; or
            a sequence assigned round-robin to the sources in code point order, nulls last.
        budget: target word count, as a multiple of the corpus word count.
        max_copies: maximum copies per document. A source's share above this cap is redistributed
            to the other sources in proportion to their weights.
        seed: the same seed produces the same mix, regardless of input order or partitioning.
        fan_in: number of documents per reduction tree node; an average for leaf nodes.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 42
    fan_in: int = 64

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(*values, self.budget, self.max_copies) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "a mix needs weights, a fan-in of two or more, and nothing negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row of `docs` (`doc_id`, `text`, `source`) to sample.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the sampled word count
    `taken`, `source` and `copies`. Each source deviates from its target by at most half the size of
    its last undecided document, which is rounded to the nearest whole copy.

    Null is treated as a separate source and as a valid id. Null and empty texts have size 0 and
    never get a fractional copy. Duplicate rows are sampled and returned individually, regardless of
    their count. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_copy_counts(docs, config).select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.col("origin.name").alias("source"),
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving all columns.

    Copies of rows with the same id, text and source take their other columns from one such row.
    """
    totals = F.count("*").alias("rows"), F.sum("copies").alias("times")
    counts_df = checkpoint(
        _compute_copy_counts(docs, config)
        .groupBy("key")
        .agg(*totals)
        .where(F.col("times") > 0)
    )
    max_rows_per_key, max_repeats = (
        counts_df.agg(F.max("rows"), F.max("times")).fillna(0).first()
    )
    keyed_df = to_keyed_rows(docs, _document_key())
    if max_rows_per_key > 1:
        keyed_df = keyed_df.dropDuplicates(["key"])
    return _replicate_rows(
        keyed_df.join(counts_df.hint("shuffle_hash"), "key"), max_repeats
    ).select("row.*")


def _document_key() -> Column:
    return row_key("doc_id", "text", "source")


def _replicate_rows(df: DataFrame, max_repeats: int) -> DataFrame:
    """Explode each row into `times` copies indexed by `twin`, repartitioning for large counts."""
    last_idx = F.col("times") - 1
    batches_df = df.withColumn(
        "twin", F.explode(F.sequence(F.lit(0), last_idx, F.lit(REPEAT_BATCH_SIZE)))
    )
    if max_repeats > REPEAT_BATCH_SIZE:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches_df = batches_df.repartition(num_partitions, "key", "twin")
    copy_indices = F.sequence(
        "twin", F.least(F.col("twin") + REPEAT_BATCH_SIZE - 1, last_idx)
    )
    return batches_df.withColumn("twin", F.explode(copy_indices))


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    source_key = F.struct(
        F.isnull("source").alias("unnamed"), F.col("source").alias("name")
    )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sizes_df = docs.select(
        source_key.alias("origin"),
        _document_key().alias("key"),
        word_count.alias("size"),
    )
    distinct_df = checkpoint(
        sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("times"))
    )
    sources_df = checkpoint(_compute_source_targets(distinct_df, config))
    max_leaves, max_repeats = (
        sources_df.agg(F.max("leaves"), F.max("most_times")).fillna(1).first()
    )
    row_hash = F.xxhash64("key", "twin", F.lit(config.seed))
    units_df = _replicate_rows(distinct_df, max_repeats).withColumn("ticket", row_hash)
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    leaves_df = salted_left_join(
        units_df, sources_df, ["origin"], spread_by="ticket"
    ).select(
        "origin",
        F.pmod("ticket", "leaves").alias("node"),
        F.struct(
            *["size", "ticket", "key", "source_size", "target"],
            ((rate - F.floor(rate)) * F.col("size")).alias("mass"),
            F.floor(rate).cast("int").alias("copies"),
        ).alias("unit"),
    )
    rounded_df = _tree_reduce_units(leaves_df, max_leaves, config).select(
        "origin", "unit.*"
    )
    extra_copy = (F.col("mass") > F.col("size") / 2).cast("int")
    return rounded_df.withColumn("copies", F.col("copies") + extra_copy)


def _compute_source_targets(distinct_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word count, target, tree leaf count and maximum duplicate count.

    Targets are `min(cap, level * weight)` (water-filling). With sources ordered by when they reach
    their caps, the level is the maximum of (budget - preceding caps) / (remaining weights).
    """
    sources_df = distinct_df.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("times")).alias("source_size"),
        F.ceil(F.sum("times") / config.fan_in).alias("leaves"),
        F.max("times").alias("most_times"),
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_copies)
    weighted_df = checkpoint(_with_source_weights(sources_df, config.weights))
    budget = config.budget * (weighted_df.agg(F.sum("source_size")).first()[0] or 0)

    order_cols = ["full_at", "origin"]
    active_df = weighted_df.where(weight > 0).withColumn("full_at", cap / weight)
    remaining_budget_df = with_running_total(active_df, [], order_cols, cap).select(
        *order_cols, "weight", (budget - F.col("before")).alias("left")
    )
    levels_df = with_running_total(remaining_budget_df, [], order_cols, weight)
    level = levels_df.agg(
        F.max(F.try_divide("left", F.col("total") - F.col("before")))
    ).first()[0]
    return weighted_df.withColumn("target", F.least(cap, weight * (level or 0.0))).drop(
        "weight"
    )


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        name = F.col("origin.name")
        weight_cases = [
            F.when(name.eqNullSafe(source), float(w)) for source, w in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    cyclic_weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return (
        with_row_number(sources_df, [], ["origin"], "place")
        .withColumn("weight", cyclic_weight)
        .drop("place")
    )


def _tree_reduce_units(
    undecided_df: DataFrame, num_nodes: int, config: MixConfig
) -> DataFrame:
    """Return each unit once, with `mass` rounded to 0 or `size` for all but one unit per source."""
    decided_dfs, level = [], 0
    while True:
        grouped_df = undecided_df.groupBy("origin", "node").agg(
            F.sort_array(F.collect_list("unit"), asc=False).alias("units")
        )
        outcome = _pivotal_sample(F.col("units"), F.lit(f"{config.seed}/{level}"))
        sampled_df = checkpoint(
            grouped_df.select("origin", "node", outcome.alias("outcome"))
        )
        decided_dfs.append(
            sampled_df.select("origin", F.explode("outcome.decided").alias("unit"))
        )
        parent = F.floor(F.col("node") / config.fan_in).alias("node")
        undecided_df = sampled_df.select(
            "origin", parent, F.col("outcome.undecided").alias("unit")
        )
        if num_nodes == 1:
            return union_all([*decided_dfs, undecided_df.drop("node")])
        num_nodes = -(-num_nodes // config.fan_in)
        level = level + 1


def _pivotal_sample(units: Column, salt: Column) -> Column:
    """Reduce a node's sampling units to a `decided` array and one remaining `undecided` unit."""

    def make_state(decided: Column, undecided: Column) -> Column:
        return F.struct(decided.alias("decided"), undecided.alias("undecided"))

    def round_pair(state: Column, incoming: Column) -> Column:
        current = state["undecided"]
        total = current["mass"] + incoming["mass"]
        # Move the current mass to one of its bounds, with probabilities that preserve its mean.
        high = F.least(current["size"].cast("double"), total)
        low = F.greatest(total - incoming["size"], F.lit(0.0))
        draw = F.shiftrightunsigned(F.xxhash64(incoming["ticket"], salt), 11) / float(
            1 << 53
        )
        mass = F.when(draw * (high - low) < current["mass"] - low, high).otherwise(low)
        first = current.withField("mass", mass)
        second = incoming.withField("mass", total - mass)
        return F.when(
            (mass == 0) | (mass == current["size"]),
            make_state(F.concat(state["decided"], F.array(first)), second),
        ).otherwise(make_state(F.concat(state["decided"], F.array(second)), first))

    initial_state = make_state(F.slice(units, 1, 0), units[0])
    return F.aggregate(F.slice(units, 2, F.size(units)), initial_state, round_pair)
