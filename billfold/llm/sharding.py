"""Partition documents into shards of near-equal byte size, each a leaf of a k-d tree over metadata columns.

All nodes in a level are split together, each along its widest dimension at the exact byte-weighted median. Medians
are found by radix selection over compact sort keys, so the search shuffles only partial sums and collects only one
row per node. Ties are broken by row hash, which allows a hot value to be split across shards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lpad,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from billfold.llm.frames import (
    with_working_columns,
    typed_literal,
    assign_offsets,
    materialize_projection,
    restore_columns,
    row_hash,
)
from billfold.session import materialize

# Per-row overhead for the ID, added to the text size.
ROW_BYTES = 8
# Limits the size of the tree, which is serialized with every task.
MAX_SHARDS = 2**17

# Key digits resolved per radix selection pass, giving about 16**3 partial sums per node.
_DIGITS_PER_PASS = 3


class _SplitRange(NamedTuple):
    """Key range from `low` to `high` whose rows total `bytes`, with the node's split point at byte offset `goal`."""

    node: int
    dimension: int
    low: str
    high: str
    bytes: int
    goal: int


@dataclass
class _PartitionTree:
    """A k-d tree rooted at node 1, where node n has children 2n and 2n + 1. Nodes without a split route all rows left.

    `shards` maps each node in the deepest level to its range of shard IDs.
    """

    shards: dict[int, range]
    cuts: dict[int, dict] = field(default_factory=dict)
    depth: int = 0

    def deepen(self, medians: Sequence[_SplitRange]) -> None:
        """Split each node at its median row, assigning that row to the side that holds most of its bytes."""
        for median in medians:
            split_key = median.low + "~" * (2 * median.goal >= median.bytes)
            self.cuts[median.node] = {
                "dimension": median.dimension,
                "first_right": split_key,
            }
        children = {}
        for node, shards in self.shards.items():
            num_left = _count_left_leaves(shards)
            children |= {2 * node: shards[:num_left], 2 * node + 1: shards[num_left:]}
        self.shards, self.depth = children, self.depth + 1

    def node(self) -> Column:
        """Return each row's node in the deepest level by traversing the tree with its `keys`."""
        splits = self.per_node(self.cuts, "struct<dimension: int, first_right: string>")

        def select_child(node: Column, _: Column) -> Column:
            goes_right = (
                get("keys", splits[node]["dimension"]) >= splits[node]["first_right"]
            )
            return 2 * node + when(goes_right, 1).otherwise(0)

        return aggregate(array_repeat(lit(0), self.depth), lit(1), select_child)

    def shard(self) -> Column:
        """Return the first shard ID of each row's node."""
        return self.per_node(
            {node: shards.start for node, shards in self.shards.items()}, "int"
        )[self.node()]

    def per_node(self, values: Mapping[int, object], element_type: str) -> Column:
        """Build an array literal indexed by node ID, with nulls for nodes missing from `values`."""
        return typed_literal(
            [values.get(node) for node in range(2 << self.depth)],
            f"array<{element_type}>",
        )


def shard_documents(
    docs_df: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int = 2**30,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in bytes, its zero-based `shard` and its zero-based `slot` within that shard.

    Nodes are split until there are `shards` leaves or, by default, as many as `target_bytes` requires. A node with
    an odd number of leaves is split proportionally. Shard sizes are within about one document of the mean. Shards
    may be empty if there are fewer documents than shards or a document is larger than a shard.

    `dimensions` are metadata columns. A dimension's width is its range for numbers, dates and timestamps, and its
    cardinality otherwise, each relative to the whole corpus; ties go to the first dimension. Nulls, non-finite
    numbers and numbers of magnitude 1e20 or more sort first. Identical rows get different slots. Groups of up to
    `MAX_COLOCATED_DUPLICATES` share a shard as if they were one document; larger groups may be split across shards.
    The result does not depend on row order or partitioning.
    """
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES
    value_cols = {
        f"value_{index}": _to_sortable(
            col(name), docs_df.select(name).schema[0].dataType
        )
        for index, name in enumerate(dimensions)
    }
    working_df, projection_df = materialize_projection(
        with_working_columns(docs_df, size=size, hash=row_hash(seed), **value_cols),
        "hash",
        "size",
        *value_cols,
    )
    is_text = {
        name: dtype == "string" for name, dtype in working_df.select(*value_cols).dtypes
    }
    keys = array(*(_sort_key(col(name), is_text[name]) for name in value_cols))
    points_df = materialize(projection_df.withColumn("keys", keys))
    shard_cols = {
        "shard": _grow_tree(points_df, is_text, shards, target_bytes).shard(),
        "order": xxhash64("hash"),
    }
    sharded_df, _ = assign_offsets(
        working_df.withColumn("keys", keys).withColumns(shard_cols),
        points_df.withColumns(shard_cols),
        "shard",
        lit(1),
    )
    return restore_columns(
        sharded_df.withColumnRenamed("offset", "slot"), docs_df, "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `shard_documents` output to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _to_sortable(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(dtype, NumericType):
        return value.cast("string")
    return value.try_cast("decimal(26,6)")


def _sort_key(value: Column, is_text: bool) -> Column:
    """Concatenate an order-preserving encoding of `value`, a separator that sorts before digits, and the row hash."""
    digits = F.hex(value) if is_text else (value + expr("2E20BD")).cast("string")
    return concat(coalesce(digits, lit("")), lit("!"), lpad(F.hex("hash"), 16, "0"))


def _count_left_leaves(shards: range) -> int:
    return (len(shards) + 1) // 2


def _grow_tree(
    points_df: DataFrame,
    is_text: Mapping[str, bool],
    shards: int | None,
    target_bytes: int,
) -> _PartitionTree:
    node_stats = _describe_nodes(points_df, lit(1), is_text)
    if not node_stats:
        return _PartitionTree({1: range(1)})
    (root_stats,) = node_stats
    shards = shards or -(-root_stats.bytes // target_bytes)
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than {MAX_SHARDS}; choose larger ones."
        )
    tree = _PartitionTree({1: range(shards)})
    while 2**tree.depth < shards:
        node_stats = (
            _describe_nodes(points_df, tree.node(), is_text)
            if tree.depth
            else node_stats
        )
        splits = [
            _initial_split_range(row, root_stats, tree.shards[row.node])
            for row in node_stats
            if len(tree.shards[row.node]) > 1
        ]
        while unresolved := [split for split in splits if split.low != split.high]:
            splits = [
                split for split in splits if split.low == split.high
            ] + _narrow_split_ranges(points_df, tree, unresolved)
        tree.deepen(splits)
    return tree


def _describe_nodes(
    points_df: DataFrame, node: Column, is_text: Mapping[str, bool]
) -> list[Row]:
    """Collect each node's total bytes and the width, minimum key and maximum key of each dimension."""
    widths = (
        approx_count_distinct(name) - 1 if is_string else F.max(name) - F.min(name)
        for name, is_string in is_text.items()
    )
    keys = [col("keys")[index] for index in range(len(is_text))]
    stats_df = points_df.groupBy(node.alias("node")).agg(
        F.sum("size").alias("bytes"),
        array(*(greatest(width.cast("double"), lit(0.0)) for width in widths)).alias(
            "widths"
        ),
        array(*map(F.min, keys)).alias("lows"),
        array(*map(F.max, keys)).alias("highs"),
    )
    return stats_df.collect()


def _initial_split_range(stats: Row, root_stats: Row, shards: range) -> _SplitRange:
    relative_widths = [
        width / root_width if root_width else 0.0
        for width, root_width in zip(stats.widths, root_stats.widths, strict=True)
    ]
    widest_dim = relative_widths.index(max(relative_widths))
    target_offset = stats.bytes * _count_left_leaves(shards) // len(shards)
    return _SplitRange(
        stats.node,
        widest_dim,
        stats.lows[widest_dim],
        stats.highs[widest_dim],
        stats.bytes,
        target_offset,
    )


def _narrow_split_ranges(
    points_df: DataFrame, tree: _PartitionTree, splits: Sequence[_SplitRange]
) -> list[_SplitRange]:
    """Sum bytes by the first key digits after each range's common prefix and keep the bin with the split point."""
    search_ranges = tree.per_node(
        {
            split.node: {
                **split._asdict(),
                "settled": len(commonprefix([split.low, split.high])),
            }
            for split in splits
        },
        "struct<node: int, dimension: int, low: string, high: string, goal: bigint, settled: int>",
    )
    key = get("keys", "dimension")
    bins_df = (
        points_df.select("size", "keys", inline(array(search_ranges[tree.node()])))
        .where(key.between(col("low"), col("high")))
        .groupBy(
            "node", "dimension", "goal", left(key, col("settled") + _DIGITS_PER_PASS)
        )
        .agg(
            struct(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("size").alias("bytes"),
            ).alias("bin")
        )
    )

    def advance_bin(acc: Column, next_bin: Column) -> Column:
        next_state = struct(
            next_bin.alias("bin"), (acc["goal"] - acc["bin"]["bytes"]).alias("goal")
        )
        return when(acc["bin"]["bytes"] <= acc["goal"], next_state).otherwise(acc)

    initial_state = struct(
        expr("named_struct('low', '', 'high', '', 'bytes', 0L)").alias("bin"), "goal"
    )
    final_state = aggregate(sort_array(collect_list("bin")), initial_state, advance_bin)
    selected_df = bins_df.groupBy("node", "dimension", "goal").agg(
        final_state.alias("held")
    )
    return [
        _SplitRange(*row)
        for row in selected_df.select(
            "node", "dimension", "held.bin.*", "held.goal"
        ).collect()
    ]
