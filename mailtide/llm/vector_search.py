"""Exact top-k search by inner product, over a forest of M-trees stored as a table of pages.

Vectors are hash-partitioned into trees of bounded size, and queries into blocks of bounded size. Each
task searches one block in one tree, and the top results per query are merged across the trees.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailtide.llm.corpus import read_table
from mailtide.llm.metric_tree import Page, BestFirstSearch, build_pages, squared_norms
from mailtide.settings import get_shuffle_partitions
from mailtide.storage.scratch import IterationState, materialize

_PAGE_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "page": pa.int64(),
        "greatest_square": pa.float64(),
        "ids": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "parent_distances": pa.list_(pa.float64()),
        "radii": pa.list_(pa.float64()),
        "children": pa.list_(pa.int64()),
    }
)
_HIT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)

# The inner product of two vectors with squared norms below this limit fits in a long.
_MAX_SQUARED_NORM = 9e18


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to the long `floor(scale * x)`; null, non-finite or overflowing values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


class MetricForest:
    """An index over a table of integer vectors (`vec_id`, `vector`), built once and searched any number of times.

    A candidate or query row is ignored if its id, its vector or any component is null, or if its
    norm is so large that a score could overflow. Vectors with fewer dimensions are zero-padded.
    Each tree holds about `tree_components` vector components, in pages of `page_size` entries.
    """

    def __init__(
        self, vectors: DataFrame, page_size: int = 64, tree_components: int = 1_000_000
    ):
        if page_size < 2:
            raise ValueError("A page must hold at least two entries")
        valid_vectors = _materialize_valid_vectors(vectors)
        self._width = valid_vectors.figures["width"] or 1
        self._tree_rows = max(1, tree_components // self._width)
        self._trees = max(1, math.ceil(valid_vectors.count / self._tree_rows))
        partitioned = _repartition_groups(
            valid_vectors.rows.withColumn("tree", _hash_bucket(self._trees)),
            self._trees,
            "tree",
        )
        build_tree = _tree_builder(self._width, page_size)
        self.pages = materialize(
            partitioned.groupBy("tree").applyInArrow(
                build_tree, from_arrow_schema(_PAGE_SCHEMA)
            )
        )
        valid_vectors.discard()

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        exclude_self: bool = True,
        block_rows: int = 4_096,
    ) -> DataFrame:
        """Return up to `k` highest-scoring matches for each row of `queries` (`vec_id`, `vector`).

        The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`; ties go to the smaller id.
        With `exclude_self`, candidates with the query's own id are skipped. Duplicate query rows each
        get their own results, and duplicate candidates are ranked separately.
        """
        valid_queries = _materialize_valid_vectors(queries)
        num_blocks = max(
            1, math.ceil(valid_queries.count / min(block_rows, self._tree_rows))
        )
        replicated_queries = valid_queries.rows.withColumn(
            "block", _hash_bucket(num_blocks)
        ).withColumn("tree", _explode_buckets(self._trees))
        sides = [
            replicated_queries,
            self.pages.withColumn("block", _explode_buckets(num_blocks)),
        ]
        left, right = (
            _repartition_groups(
                side, self._trees * num_blocks, "tree", "block"
            ).groupBy("tree", "block")
            for side in sides
        )
        search_tree = _tree_searcher(self._width, k, exclude_self)
        hits = left.cogroup(right).applyInArrow(
            search_tree, from_arrow_schema(_HIT_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("row").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _materialize_valid_vectors(vectors: DataFrame) -> IterationState:
    """Materialize the valid vectors with a unique `row` id, so that duplicates can hash to different buckets."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return IterationState(
        valid_df.withColumn("row", monotonically_increasing_id()),
        width=F.max(size("vector")),
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("row"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))


def _repartition_groups(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    """Repartition to a fixed count, since AQE coalesces by byte size, which understates a group's compute cost."""
    return df.repartition(
        min(2 * num_groups, get_shuffle_partitions(df.sparkSession)), *keys
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to `dim` components.

    Truncation is safe because the extra components would only be multiplied by the index's zero padding.
    """
    fixed_size = pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    return pc.list_flatten(fixed_size).fill_null(0).to_numpy().reshape(-1, dim)


def _tree_builder(dim: int, page_size: int) -> Callable[[pa.Table], pa.Table]:
    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        vectors = _to_matrix(group["vector"], dim)
        pages = build_pages(group["vec_id"].to_numpy(), vectors, page_size)
        columns = {
            "tree": [group["tree"][0].as_py()] * len(pages),
            "page": range(len(pages)),
            "greatest_square": [squared_norms(vectors).max()] * len(pages),
            **{
                field: [getattr(page, field).ravel() for page in pages]
                for field in Page._fields
            },
        }
        return pa.table(columns, _PAGE_SCHEMA)

    return build_tree


def _tree_searcher(
    dim: int, k: int, exclude_self: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tree(queries: pa.Table, page_table: pa.Table) -> pa.Table:
        if not len(queries) or not len(page_table):
            return _HIT_SCHEMA.empty_table()
        page_table = page_table.sort_by("page")
        fields = [
            [cell.values.to_numpy() for cell in page_table[field]]
            for field in Page._fields
        ]
        pages = [
            page._replace(vectors=page.vectors.reshape(-1, dim))
            for page in map(Page, *fields)
        ]
        query_ids = queries["vec_id"].to_numpy()
        max_squared_norm = page_table["greatest_square"][0].as_py()
        search = BestFirstSearch(
            query_ids,
            _to_matrix(queries["vector"], dim),
            max_squared_norm,
            k,
            exclude_self,
        )
        query_indices, ids, scores = search.run(pages)
        return pa.table(
            [queries["row"].take(query_indices), query_ids[query_indices], ids, scores],
            schema=_HIT_SCHEMA,
        )

    return search_tree


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return MetricForest(vectors).search(vectors.where(col("vec_id") % 50 == 0))
