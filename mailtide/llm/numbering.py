"""Assign global row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from mailtide.operators.shapes import literal_table
from mailtide.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the bits above.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], col_name: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers as `col_name`, ordered by `order_by`. Return the result and the row count.

    Rows are range-partitioned, sorted and materialized with their index within the partition, so the
    numbers are stable after executor loss. Ties are broken by input partition, so even identical rows
    spread across partitions. Only one count per partition is collected and broadcast.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    indexed_df = (
        partitioned_df.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn(col_name, monotonically_increasing_id())
    )
    materialized_df = materialize(indexed_df).withColumn(
        "_range", shiftright(col_name, _ROW_BITS)
    )

    sizes = sorted(materialized_df.groupBy("_range").count().collect())
    *starts, row_count = accumulate((size for _, size in sizes), initial=0)
    offsets = [
        (part_id, start - (part_id << _ROW_BITS))
        for (part_id, _), start in zip(sizes, starts, strict=True)
    ]
    joined_df = materialized_df.join(
        broadcast(literal_table(df.sparkSession, offsets, "_range long, _shift long")),
        "_range",
    )
    return (
        joined_df.withColumn(col_name, col(col_name) + col("_shift")).drop(
            "_range", "_shift"
        ),
        row_count,
    )
