"""Predicates that prune a stream's stored history to the rows a micro-batch can affect.

History is bucketed by `day` and a hash of `contact_id`. A very late row therefore selects only a few
buckets from its own days, not the whole date range between it and the rest of its batch.
"""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    datediff,
    from_json,
    get,
    isnull,
    lit,
    pmod,
)

# Each day's affected buckets are encoded as a bitmask in a single long.
_NUM_BUCKETS = 64


def in_affected_buckets(affected: DataFrame) -> Column:
    """Match rows with a null `day` or a (day, bucket) pair in `affected`. Collects one bitmask per day."""
    bucket = pmod(F.hash("contact_id"), lit(_NUM_BUCKETS))
    bucket_bit = call_function("shiftleft", lit(1).cast("long"), bucket)
    masks = dict(
        affected.dropna(subset="day").groupBy("day").agg(bit_or(bucket_bit)).collect()
    )
    if not masks:
        return isnull("day")
    first_day = min(masks)
    masks_by_offset = [
        masks.get(first_day + timedelta(offset), 0)
        for offset in range((max(masks) - first_day).days + 1)
    ]
    mask = get(
        from_json(lit(json.dumps(masks_by_offset)), "array<long>"),
        datediff("day", lit(first_day)),
    )
    return (isnull("day") | _build_day_range_filter(sorted(masks))) & ~bit_get(
        mask, bucket
    ).eqNullSafe(0)


def _build_day_range_filter(days: list[date]) -> Column:
    """Match `days` with ranges, which all push down to Parquet; a long IN list would collapse to one range."""
    if (days[-1] - days[0]).days < len(days):
        return col("day").between(days[0], days[-1])
    return _build_day_range_filter(days[: len(days) // 2]) | _build_day_range_filter(
        days[len(days) // 2 :]
    )
