"""Operators that combine or generate rows: unions, report grids, integer ranges and literal tables."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.types import StructType

_RANGE_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_source_flag(
    first: DataFrame, second: DataFrame, flag_col: str
) -> DataFrame:
    """Union two DataFrames, adding a boolean `flag_col` that is true for rows from `second`."""
    return first.withColumn(flag_col, lit(False)).unionByName(
        second.withColumn(flag_col, lit(True))
    )


def fill_grid(counts: DataFrame, **dimensions: Iterable | Column) -> DataFrame:
    """Group `counts` by `dimensions` and sum the other columns, zero-filling missing combinations."""
    grid = counts.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        grid = grid.withColumn(
            name, explode(values if isinstance(values, Column) else lit(list(values)))
        )
    measures = [name for name in counts.columns if name not in dimensions]
    padded = counts.unionByName(grid.withColumns({name: lit(0) for name in measures}))
    return padded.groupBy(*dimensions).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def explode_range(df: DataFrame, length: Column, index_col: str) -> DataFrame:
    """Repeat each row `length` times with a zero-based `index_col`, dropping rows without a positive length.

    Long ranges are chunked and repartitioned across tasks to avoid building one huge array.
    """
    last_index = length.cast("long") - 1
    chunks = df.filter(length > 0).withColumn(
        "_chunk", explode(sequence(lit(0), last_index, lit(_RANGE_CHUNK)))
    )
    indices = sequence(
        col("_chunk"), least(col("_chunk") + (_RANGE_CHUNK - 1), last_index)
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(index_col, explode(indices))
        .drop("_chunk")
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
