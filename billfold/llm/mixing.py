"""Mix sources by target weight into shards that each approximate a random sample of the full mix.

Each source's documents are ordered by hash, repeated until the source's target is reached, and split into blocks.
Recursive multivariate hypergeometric splits allocate the exact block quotas to shards. Each shard then takes a
disjoint range of each source's permuted blocks and shuffles them locally. Only the quotas are planned on the driver;
each document's shard is computed from its offset.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    inline,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from billfold.llm.frames import (
    with_working_columns,
    collect_at_most,
    assign_offsets,
    materialize_projection,
    restore_columns,
    row_hash,
    create_broadcast_table,
)

Source = str | None

WORD = r"[^\x20\x09-\x0D]+"
# Limits the size of the broadcast plan, which holds one value per (source, shard) pair.
MAX_PLAN_CELLS = 2**22


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sorted sources (null last).
    The mix targets `scale` times the corpus word count and uses each document at most `max_epochs` times.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    scale: float = 1.0
    max_epochs: int = 3
    shards: int = 24
    block_words: int = 2048
    seed: int = 0


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Allocate the word budget by weight, redistributing any source's shortfall among the remaining sources."""
    weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source's weight must not be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(config.scale) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    # Process sources in the order they are exhausted, so any shortfall is redistributed to all remaining sources.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            budget * active_weights[source] / remaining_weight,
            config.max_epochs * sizes[source],
        )
        targets[source], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - active_weights[source],
        )
    return targets


def hypergeometric_draw(
    quotas: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-source counts for `sample_size` blocks sampled without replacement. Supports quotas of any size.

    Takes a Bernoulli sample of the blocks, then corrects the small surplus or shortfall with uniformly chosen
    blocks. All subsets remain equally likely, so the counts are exactly multivariate hypergeometric.
    """
    counts = rng.binomial(quotas, sample_size / max(quotas.sum(), 1))
    shortfall = sample_size - counts.sum()
    pool = quotas - counts if shortfall > 0 else counts
    indices = rng.choice(pool.sum(), abs(shortfall), replace=False)
    return counts + np.sign(shortfall) * np.bincount(
        np.cumsum(pool).searchsorted(indices, "right"), minlength=len(pool)
    )


def split_quotas(quotas: np.ndarray, shards: range, seed: int) -> np.ndarray:
    """Return block counts per shard and source. Quotas are met exactly and shard sizes differ by at most one block."""
    if len(shards) == 1:
        return quotas[np.newaxis]
    mid = len(shards) // 2
    rng = np.random.default_rng([seed, shards.start, shards.stop])
    left = hypergeometric_draw(quotas, int(quotas.sum()) * mid // len(shards), rng)
    return np.vstack(
        [
            split_quotas(left, shards[:mid], seed),
            split_quotas(quotas - left, shards[mid:], seed),
        ]
    )


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its `placements`.

    A placement (epoch, shard, position) is one occurrence of the whole document in the mix. Each source's sampled
    word count is within half a document of its target. A null `source` is treated as a separate source; sources
    without a weight and documents without words get no placements. Duplicate rows count as separate documents, and
    large groups of duplicates are distributed across all tasks. The result depends on the rows and the seed, not on
    row order or partitioning.
    """
    return restore_columns(
        _with_placements(docs_df, config),
        docs_df,
        "size",
        "source_size",
        "target",
        "placements",
    )


def mix_sources(
    docs_df: DataFrame, config: MixConfig, with_places: bool = True
) -> DataFrame:
    """Return one row per placement from `plan_mix`, sorted by shard and in pseudo-random order within each shard.

    If `with_places` is true, add each placement's `epoch`, `shard` and `position` to the columns of `docs_df`.
    """
    mixed_df = (
        _with_placements(docs_df, config)
        .select("*", inline("placements"))
        .orderBy("shard", "position")
    )
    return restore_columns(
        mixed_df, docs_df, *(("epoch", "shard", "position") if with_places else ())
    )


def _with_placements(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("bigint")
    working_df = with_working_columns(
        docs_df,
        source=col("source").cast("string"),
        size=word_count,
        order=row_hash(config.seed),
    )
    offsets_df, totals_df = assign_offsets(
        *materialize_projection(working_df, "order", "source", "size"),
        "source",
        col("size")
    )
    source_totals = collect_at_most(
        totals_df, MAX_PLAN_CELLS // config.shards, "sources to mix"
    )
    sizes = dict(
        sorted(source_totals, key=lambda row: (row.source is None, row.source))
    )
    plan_df = create_broadcast_table(
        docs_df.sparkSession,
        _build_source_plans(sizes, config),
        "name string, source_size bigint, target double, quota bigint, stride bigint, shift bigint, ends array<bigint>",
    )
    joined_df = offsets_df.join(plan_df, col("source").eqNullSafe(col("name")))
    return joined_df.withColumn("placements", _placements(config))


def _build_source_plans(sizes: Mapping[Source, int], config: MixConfig) -> list[tuple]:
    """Return each source's size, target, block quota, block permutation and per-shard end offsets."""
    targets = compute_source_targets(sizes, config)
    quotas = [math.ceil(target / config.block_words) for target in targets.values()]
    end_offsets = (
        split_quotas(np.array(quotas, np.int64), range(config.shards), config.seed)
        .cumsum(axis=0)
        .T.tolist()
    )
    rng = np.random.default_rng(config.seed)
    return [
        (
            source,
            sizes[source],
            targets[source],
            quota,
            *_affine_permutation(quota, rng),
            shard_ends,
        )
        for source, quota, shard_ends in zip(sizes, quotas, end_offsets, strict=True)
    ]


def _affine_permutation(length: int, rng: np.random.Generator) -> tuple[int, int]:
    """Return a stride and shift such that (block * stride + shift) mod length is a permutation of the blocks."""
    while True:
        stride, shift = rng.integers(1, length + 2, 2).tolist()
        if math.gcd(stride, length) == 1:
            return stride, shift


def _placements(config: MixConfig) -> Column:
    def get_midpoint(epoch: Column) -> Column:
        return epoch * col("source_size") + col("offset") + col("size") / 2

    def build_placement(epoch: Column) -> Column:
        block = floor(get_midpoint(epoch) / config.block_words).cast("decimal(18,0)")
        permuted_block = ((block * col("stride") + col("shift")) % col("quota")).cast(
            "bigint"
        )
        position = xxhash64("order", epoch)
        return struct(
            epoch.alias("epoch"),
            _find_shard(permuted_block, config.shards).alias("shard"),
            position.alias("position"),
        )

    epochs = sequence(lit(0), lit(config.max_epochs - 1))
    selected_epochs = F.filter(
        epochs, lambda epoch: (col("size") > 0) & (get_midpoint(epoch) < col("target"))
    )
    return transform(selected_epochs, build_placement)


def _find_shard(block: Column, num_shards: int) -> Column:
    """Find the shard for `block` by binary search, counting the shards whose ranges end at or before it."""
    steps = lit([2**power for power in reversed(range(num_shards.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get("ends", acc + step - 1) <= block, acc + step
        ).otherwise(acc),
    )
