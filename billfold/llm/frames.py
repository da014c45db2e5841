"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    from_json,
    lit,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billfold.operators.relations import broadcast_if_small
from billfold.session import materialize, get_parallelism

# Maximum number of exact duplicates of a row (equal in every column) that stay colocated.
MAX_COLOCATED_DUPLICATES = 8

# Texts are processed in slices of about this many bytes to keep intermediate arrays small.
_SLICE_BYTES = 2**18
# Per-row overhead added to the text size, which caps the row count in slices of very short texts.
_ROW_BYTES = 2**10
_BUCKETS_PER_TASK = 4


def make_text_udf(
    batch_fn: Callable[..., Mapping[str, ArrayLike]], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap a function over a list of texts in an Arrow UDF that returns a struct matching `schema_ddl`.

    `batch_fn` returns one array per field. Null texts are passed as empty strings and invalid UTF-8 is replaced
    with U+FFFD. Any additional columns are passed as lists.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_slice(encoded: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        texts = [
            (value or b"").decode(errors="replace") for value in encoded.to_pylist()
        ]
        outputs = batch_fn(texts, *(column.to_pylist() for column in extra_columns))
        return pa.RecordBatch.from_pydict(outputs, arrow_schema).to_struct_array()

    def process_batch(*columns: pa.Array) -> pa.Array:
        sizes = (
            pc.binary_length(columns[0]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1)
        )
        bounds = pairwise([*slice_starts, len(sizes)])
        return pa.concat_arrays(
            [
                process_slice(*(column[start:end] for column in columns))
                for start, end in bounds
            ]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    batch_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return lambda text, *extra_columns: batch_udf(text.cast("binary"), *extra_columns)


def with_working_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add the given working columns, renaming the columns of `docs` to positional aliases to avoid collisions."""
    aliases = (f"_{index}" for index in range(len(docs.columns)))
    return docs.select("*", *columns.values()).toDF(*aliases, *columns)


def passthrough_name(docs: DataFrame, name: str) -> str:
    """Return the alias that `with_working_columns` assigns to a column of `docs`."""
    return f"_{[column.lower() for column in docs.columns].index(name)}"


def restore_columns(df: DataFrame, docs: DataFrame, *outputs: str) -> DataFrame:
    """Undo `with_working_columns`: select the remaining `docs` columns, then `outputs`, which win on name conflicts."""
    alias_to_name = {
        f"_{index}": name
        for index, name in enumerate(docs.columns)
        if name.lower() not in outputs
    }
    passthrough_columns = (
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if alias in df.columns
    )
    return df.select(*passthrough_columns, *outputs)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    df = with_working_columns(docs, fields=struct)
    return restore_columns(
        df.select("*", "fields.*"), docs, *df.schema["fields"].dataType.names
    )


def row_hash(seed: int) -> Column:
    """Return a 64-bit hash of the entire row. Supports all column types."""
    return xxhash64(lit(seed), F.struct("*").cast("string"))


def create_broadcast_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a broadcast-hinted DataFrame from plan or model rows. The caller must bound the row count."""
    schema = StructType.fromDDL(schema_ddl)
    records = typed_literal(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        f"array<{schema.simpleString()}>",
    )
    return broadcast(spark.tvf.inline(records))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of `data_type`. The caller must bound their size."""
    return from_json(lit(json.dumps(value)), data_type)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `ValueError` if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def materialize_projection(
    df: DataFrame, row_key: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return `df` and a materialized projection of `row_key` and `columns`, for planning without rereading the texts.

    `row_key` must hold a `row_hash`. In both results, rows that occur more than `MAX_COLOCATED_DUPLICATES` times get
    salted keys so that they can be spread across tasks. The duplicates are identical, so it does not matter which
    gets which key, and the results are independent of row order and partitioning.
    """
    projection_df = materialize(df.select(row_key, *columns))
    counts_df = projection_df.groupBy(row_key).agg(count("*").alias("copies"))
    hot_keys_df = materialize(counts_df.where(col("copies") > MAX_COLOCATED_DUPLICATES))
    if not (num_hot_keys := hot_keys_df.count()):
        return df, projection_df
    hot_keys_df = broadcast_if_small(hot_keys_df, num_hot_keys)
    return _spread_duplicates(df, row_key, hot_keys_df), materialize(
        _spread_duplicates(projection_df, row_key, hot_keys_df)
    )


def _spread_duplicates(
    df: DataFrame, row_key: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Deduplicate each hot key, then regenerate its n copies with salted keys in two explodes of about sqrt(n) each."""
    # Spark also applies this window group limit before the shuffle, so each task sends only one row per key.
    row_number = F.row_number().over(Window.partitionBy(row_key).orderBy("copies"))
    deduplicated_df = (
        df.join(hot_keys_df, row_key)
        .withColumn("place", row_number)
        .where(col("place") == 1)
    )
    stride = ceil(sqrt("copies"))
    exploded_df = deduplicated_df.withColumn(
        "first_copy", explode(sequence(lit(0), stride - 1))
    )
    repartitioned_df = exploded_df.repartition(
        get_parallelism(df.sparkSession), row_key, "first_copy"
    )
    copies_df = repartitioned_df.withColumn(
        "copy", explode(sequence("first_copy", col("copies") - 1, stride))
    )
    salted_df = copies_df.withColumn(row_key, xxhash64(row_key, "copy")).select(
        *df.columns
    )
    return salted_df.unionByName(df.join(hot_keys_df, row_key, "left_anti"))


def assign_offsets(
    df: DataFrame, projection_df: DataFrame, group_key: str, weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute an exclusive prefix sum of `weight` per group, sorted by `order`, a uniformly distributed 64-bit hash.

    Returns the rows with `offset`, the total weight of preceding rows, and the groups with their `total`. Groups are
    split into hash-range buckets, with weights taken from `projection_df`, so that a large group uses all tasks.
    """
    bucket_bits = (_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    bucket = F.struct(group_key, shiftright("order", 64 - bucket_bits).alias("range"))
    bucket_totals_df = materialize(
        projection_df.groupBy(bucket.alias("lane")).agg(F.sum(weight).alias("total"))
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy(f"lane.{group_key}").orderBy("lane.range")
    ) - col("total")
    bucket_offsets_df = broadcast_if_small(
        bucket_totals_df.select("lane", bucket_offset.alias("base")),
        bucket_totals_df.count(),
    )
    running_window = (
        Window.partitionBy("lane")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = (
        df.withColumn("lane", bucket)
        .withColumn("offset", F.sum(weight).over(running_window) - weight)
        .join(bucket_offsets_df, "lane")
    )
    return (
        offsets_df.withColumn("offset", col("base") + col("offset")).drop(
            "lane", "base"
        ),
        bucket_totals_df.groupBy(col(f"lane.{group_key}").alias(group_key)).agg(
            F.sum("total").alias("total")
        ),
    )
