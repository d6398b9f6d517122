"""Profile every JSON field returned by the service to detect schema drift and personal data.

Bodies are traversed as variants on the map side, so only counts per response and path are
shuffled. A Python fallback handles the rare deeply nested values and bodies that exceed variant limits.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    is_variant_null,
    lit,
    map_entries,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import union_all
from mailtide.schemas import LONG, TEXT, table
from mailtide.sources.client import parse_json_object
from mailtide.sources.dataset import RESPONSE_LOGS, Dataset
from mailtide.sources.responses import good_response
from mailtide.storage.scratch import IterationState

_RESPONSE_KEY = ["source", "response_id"]
_COUNTS_SCHEMA = table(
    source=TEXT, response_id=LONG, path=TEXT, occurrences=LONG, nulls=LONG
)

# Object and array nesting levels traversed in the JVM. A clicked link's fields are at depth five.
_MAX_VARIANT_DEPTH = 6


def _node_struct(
    path: Column,
    value: Column,
    *,
    is_null: Column | None = None,
    rest: Column | None = None,
) -> Column:
    """Build a JSON node. `is_null` is set only for fields; `value` or JSON text `rest` holds untraversed content."""
    is_null = lit(is_null).cast("boolean")
    rest = lit(rest).cast("string")
    return struct(
        path.alias("path"),
        value.alias("value"),
        is_null.alias("is_null"),
        rest.alias("rest"),
    )


def _parse_root_nodes(logs: DataFrame) -> DataFrame:
    # Skip parsing bodies without a colon: they have no fields, and most are just `{}`.
    valid_responses = logs.where(col("body").contains(":") & good_response())
    parsed = valid_responses.select(
        *_RESPONSE_KEY, "body", explode(array(try_parse_json("body"))).alias("value")
    )
    unparsed_body = when(col("value").isNull(), col("body"))
    return parsed.select(
        *_RESPONSE_KEY,
        inline(array(_node_struct(lit(""), col("value"), rest=unparsed_body))),
    )


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Expand each value into its fields or elements. Paths start with a dot and omit array indices."""
    path = col("path")
    fields = transform(
        map_entries(try_variant_get("value", "$", "map<string, variant>")),
        lambda field: _node_struct(
            concat_ws(".", path, field.key),
            field.value,
            is_null=is_variant_null(field.value),
        ),
    )
    elements = transform(
        try_variant_get("value", "$", "array<variant>"),
        lambda element: _node_struct(path, element),
    )
    parent = _node_struct(
        path, lit(None).cast("variant"), is_null=col("is_null"), rest=col("rest")
    )
    return nodes.select(
        *_RESPONSE_KEY,
        inline(concat(array(parent), coalesce(fields, elements, array()))),
    )


def _fields(path: str, value: object) -> Iterator[tuple[str, object]]:
    stack = [(path, value)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, list):
            stack.extend((path, element) for element in value)
        elif isinstance(value, dict):
            fields = [(f"{path}.{name}", child) for name, child in value.items()]
            stack.extend(fields)
            yield from fields


def _count_remaining_fields(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            occurrences, nulls = Counter(), Counter()
            for path, value in _fields(
                row["path"], parse_json_object(f'{{"rest": {row["rest"]}}}')["rest"]
            ):
                occurrences[path] += row["times"]
                nulls[path] += row["times"] * (value is None)
            # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
            counts = [
                (
                    row["source"],
                    row["response_id"],
                    path.encode(errors="replace"),
                    count,
                    nulls[path],
                )
                for path, count in occurrences.items()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(counts, pa.struct(to_arrow_schema(_COUNTS_SCHEMA)))
            )


def _count_fields_per_response(logs: DataFrame) -> DataFrame:
    """Return a `_COUNTS_SCHEMA` row per response and path, summed over all logged copies of the response."""
    nodes = _parse_root_nodes(logs)
    for _ in range(_MAX_VARIANT_DEPTH):
        nodes = _explode_children(nodes)
    traversal = IterationState(
        nodes.groupBy(
            *_RESPONSE_KEY, "path", coalesce("rest", to_json("value")).alias("rest")
        ).agg(
            F.count("is_null").alias("occurrences"),
            count_if("is_null").alias("nulls"),
            F.count("*").alias("times"),
        ),
        unfinished=F.count("rest"),
    )
    counts = traversal.rows.where(col("occurrences") > 0).select(*_COUNTS_SCHEMA.names)
    if not traversal.figures["unfinished"]:
        return counts
    fallback_counts = traversal.rows.where(col("rest").isNotNull()).mapInArrow(
        _count_remaining_fields, _COUNTS_SCHEMA
    )
    sums = [F.sum(name).alias(name) for name in ("occurrences", "nulls")]
    return counts.union(fallback_counts).groupBy(*_RESPONSE_KEY, "path").agg(*sums)


def profile_payload_fields(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences, nulls and responses per log and field path, using valid responses only."""
    responses = union_all(
        log.select(lit(name).alias("source"), "response_id", "http_status", "body")
        for name, log in logs.items()
    )
    # Copies of a response are identical, so dividing by the copy count deduplicates without comparing bodies.
    duplicates = (
        responses.groupBy(*_RESPONSE_KEY)
        .agg(F.count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    counts = skew_join(
        _count_fields_per_response(responses), duplicates, _RESPONSE_KEY, "left"
    ).fillna({"copies": 1})
    deduplicated_sums = [
        F.sum(call_function("div", col(name), col("copies"))).alias(name)
        for name in _COUNTS_SCHEMA.names[3:]
    ]
    return counts.groupBy("source", substr("path", lit(2)).alias("path")).agg(
        *deduplicated_sums, F.count("*").alias("responses")
    )


def run_payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON field in the three logs, including fields not declared in the schemas."""
    dataset = Dataset(spark, data_dir)
    return profile_payload_fields({name: dataset.read(name) for name in RESPONSE_LOGS})
