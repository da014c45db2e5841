"""Streaming deduplication of AWS line items, regardless of how late duplicates arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_item_stream(aws_items_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `line_item_id`, returning the id and the given columns. State holds only the ids seen so far.

    Streaming `dropDuplicates` shuffles all duplicates of an id to a single task. Each Arrow batch is therefore
    deduplicated before the shuffle, so that an item sent millions of times does not skew and stall a micro-batch.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["line_item_id"], return_index=True)
            yield batch.take(first_indices)

    items_df = aws_items_df.select("line_item_id", *columns)
    return items_df.mapInArrow(
        deduplicate_within_batches, items_df.schema
    ).dropDuplicates(["line_item_id"])
