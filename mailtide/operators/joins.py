"""Skew-aware joins between a large table with hot keys and a table with few rows per key.

One mass mailing or one monitoring mailbox can account for a third of all events. Adaptive query
execution (AQE) splits such a key only when both join inputs come directly from a shuffle. That is not
the case when one side is an aggregate, as nearly every lookup table here is, so these joins do not
rely on AQE.
"""

import functools
import math
import re
from collections.abc import Sequence
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from mailtide.operators.shapes import literal_table
from mailtide.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from mailtide.storage.files import get_input_bytes
from mailtide.storage.scratch import materialize

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Salting splits a key into pieces of at least 1/N of an average task's rows, where N is this value. Smaller keys
# need no splitting, so at most N keys per task can need salting, regardless of table size.
_PIECES_PER_TASK = 8

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# In a fan-out join, the target maximum number of a key's rows from one side to join in a single task.
_ROWS_PER_SALT = 256

# Per-field overhead in a broadcast row, in addition to the value's string length.
_FIELD_BYTES = 8


class SkewJoiner:
    """Joins `facts` on `keys` to any number of lookup tables, detecting hot keys only once.

    Each join uses the cheapest safe strategy: a plain join if the fact table is small, a broadcast
    join if the lookup table's measured size is small, and otherwise a shuffle join that salts each
    hot key across many tasks and replicates its lookup rows to each of them. A lookup table derived
    from a large input is materialized first, so that its own size determines the strategy.

    Hot-key detection takes an extra scan of a large fact table's key columns. If `facts` is expensive
    to compute, pass a table it is derived from as `keys_like` to measure and sample that instead.

    As a context manager, it persists the shuffled facts to executor disk until the block exits, so a
    loop shuffles only its lookup tables. Each of those is computed once and co-partitioned with the
    facts, and is never materialized, measured or broadcast. Lost partitions are recomputed.
    """

    def __init__(
        self,
        facts: DataFrame,
        keys: str | Sequence[str],
        keys_like: DataFrame | None = None,
    ):
        self._facts = facts
        self._measured = facts if keys_like is None else keys_like
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        self._spark = facts.sparkSession
        self._facts_are_small = fits_single_task(self._measured)
        self._keeps_facts_in_place = False
        self._placed_facts: DataFrame | None = None

    def __enter__(self) -> Self:
        self._keeps_facts_in_place = True
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._placed_facts is not None:
            self._placed_facts.unpersist()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as `facts.join(lookup, keys, how)`."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"Join type must be one of {_JOIN_TYPES}, not {how!r}")
        if self._facts_are_small:
            return self._facts.join(lookup, self._keys, how)
        if not self._keeps_facts_in_place and BROADCAST_BYTES.get(self._spark) > 0:
            lookup = (
                lookup
                if fits_single_task(lookup) or _is_materialized(lookup)
                else materialize(lookup)
            )
            if _fits_broadcast(lookup):
                return self._facts.join(broadcast(lookup), self._keys, how)
        if not self._hot_keys:
            return self._shuffled_join(self._facts, lookup, self._keys, how)
        return self._salted_join(lookup, how)

    @functools.cached_property
    def _hot_keys(self) -> list[tuple[int, int]]:
        """The hash and salt count of each hot key. Sampling affects only partitioning, not the join result."""
        hot_key_threshold = HOT_KEY_ROWS.get(self._spark)
        num_partitions = get_shuffle_partitions(self._spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
        sample = self._measured.select(xxhash64(*self._keys).alias("key_hash")).sample(
            fraction, seed=0
        )
        salt_counts = sample.groupBy("key_hash").agg(
            ceil(count("*") / (hot_key_threshold * fraction)).alias("pieces")
        )
        top_keys = (
            salt_counts.filter(col("pieces") > 1)
            .orderBy(desc("pieces"))
            .take(_PIECES_PER_TASK * num_partitions)
        )
        total_salts = sum(row.pieces for row in top_keys)
        reduction_factor = max(1, total_salts // (_PIECES_PER_TASK * num_partitions))
        return [
            (row.key_hash, math.ceil(row.pieces / reduction_factor)) for row in top_keys
        ]

    @functools.cached_property
    def _places(self) -> int:
        """The partition count for the persisted facts: one per core, or more if the input has more splits.

        An aggregate over the join shuffles one row per group and partition on every iteration. With many
        small partitions that approaches one row per fact, which cancels the benefit of persisting them.
        """
        input_splits = get_input_bytes(self._measured) / get_max_partition_bytes(
            self._spark
        )
        return math.ceil(
            min(
                max(input_splits, self._spark.sparkContext.defaultParallelism),
                get_shuffle_partitions(self._spark),
            )
        )

    def _salted_join(self, lookup: DataFrame, how: str) -> DataFrame:
        key_casts = {
            key: col(key).cast(self._facts.schema[key].dataType) for key in self._keys
        }
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        replicated_lookup = self._with_salt(lookup.withColumns(key_casts), all_salts)
        salted_facts = self._with_salt(
            self._facts, pmod(_salt_hash(self._facts), col("_salts"))
        )
        return self._shuffled_join(
            salted_facts, replicated_lookup, [*self._keys, "_salt"], how
        ).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        hot_keys = broadcast(
            literal_table(self._spark, self._hot_keys, "_key_hash long, _salts int")
        )
        with_salt_counts = df.withColumn("_key_hash", xxhash64(*self._keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return (
            with_salt_counts.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )

    def _shuffled_join(
        self, facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if not self._keeps_facts_in_place:
            return facts.join(lookup, keys, how)
        if self._placed_facts is None:
            partitioned = facts.repartition(self._places, *keys).sortWithinPartitions(
                *keys
            )
            self._placed_facts = partitioned.persist(StorageLevel.DISK_ONLY)
        # Match the partition count; Spark would reshuffle the facts if the lookup table had more partitions.
        return self._placed_facts.join(
            lookup.repartition(self._places, *keys).hint("merge"), keys, how
        )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute `facts.join(lookup, keys, how)` without sending a hot key of `facts` to a single task."""
    return SkewJoiner(facts, keys, keys_like).join(lookup, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], group_size: Column
) -> DataFrame:
    """Inner join tables whose output per key can far exceed the input, balancing tasks by output size.

    `group_size` is an expression over `keys` that estimates a key's row count on each side. The
    left rows of a large group are salted, and its right rows are replicated for each salt.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_salts = least(ceil(group_size / _ROWS_PER_SALT), lit(num_partitions))
    salted_left = left.withColumn("_lane", pmod(_salt_hash(left), num_salts))
    replicated_right = right.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    # A fixed partition count stops AQE from coalescing the salted partitions based on their small input size.
    return (
        salted_left.repartition(num_partitions, *keys, "_lane")
        .join(replicated_right, [*keys, "_lane"])
        .drop("_lane")
    )


def multiplying_left_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `facts` to `lookup`, handling hot keys on either side.

    Keys with many lookup rows fan out their fact rows, so they are joined separately and balanced by output size.
    """
    hot_lookup_keys = (
        lookup.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > _ROWS_PER_SALT)
    )
    joiner = SkewJoiner(facts, key)
    if hot_lookup_keys.isEmpty():
        return joiner.join(lookup, "left")
    lookup_with_counts = skew_join(lookup, hot_lookup_keys, key, "left")
    is_hot = col("_rows").isNotNull()
    # Keep one placeholder row per hot lookup key, so that its fact rows are not treated as unmatched.
    regular_joined = joiner.join(
        lookup_with_counts.filter(~is_hot).unionByName(
            hot_lookup_keys, allowMissingColumns=True
        ),
        "left",
    )
    hot_joined = fan_out_join(
        lookup_with_counts.filter(is_hot),
        joiner.join(hot_lookup_keys),
        [key, "_rows"],
        col("_rows"),
    )
    return regular_joined.filter(~is_hot).unionByName(hot_joined).drop("_rows")


def _salt_hash(df: DataFrame) -> Column:
    """Hash each row for salting. The partition id spreads exact duplicates and, unlike a random value, is stable on retry."""
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search(r"map<|variant(?!:)", dtype)
    ]
    return F.hash(spark_partition_id(), *hashable_columns)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough for a single task."""
    return get_input_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def _is_materialized(df: DataFrame) -> bool:
    """Return whether `df` is an unfiltered scan of one table, so materializing it would not improve its size estimate."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the measured size of `lookup` is within the broadcast threshold.

    File size is a poor estimate of decoded size, so it is used only to check that measuring is cheap.
    """
    if not fits_single_task(lookup):
        return False
    row_bytes = octet_length(struct("*").cast("string")) + _FIELD_BYTES * len(
        lookup.columns
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.get(
        lookup.sparkSession
    )
