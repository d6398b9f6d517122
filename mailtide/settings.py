"""Size thresholds. Defaults follow Spark's own settings, so a tuned cluster needs no extra configuration."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MEGABYTE = 1024 * 1024

_SIZE = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
_SHUFFLED_ROW_BYTES = 64


def parse_size(text: str) -> int:
    """Parse a Spark size string such as `64m`, `10MB` or `-1` into an integer."""
    match = _SIZE.fullmatch(text.strip().lower())
    if not match:
        raise ValueError(f"Not a size: {text!r}")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])


@dataclass(frozen=True)
class SizeSetting:
    """A size read from the session config under `key`, with a computed default when it is unset."""

    key: str
    default: Callable[[SparkSession], int]

    def get(self, spark: SparkSession) -> int:
        raw_value = spark.conf.get(self.key, None)
        return self.default(spark) if raw_value is None else parse_size(raw_value)


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return parse_size(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    return parse_size(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))


def _get_auto_broadcast_threshold(spark: SparkSession) -> int:
    return parse_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


# Input of at most this many bytes on disk fits in a single task, so it needs no skew handling.
SMALL_INPUT_BYTES = SizeSetting(
    "spark.mailtide.smallInputBytes",
    lambda spark: _get_advisory_partition_bytes(spark) // 8,
)

# A join side is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = SizeSetting(
    "spark.mailtide.broadcastBytes", _get_auto_broadcast_threshold
)

# A join key with more rows than this (a quarter of a partition by default) is salted across tasks.
HOT_KEY_ROWS = SizeSetting(
    "spark.mailtide.hotKeyRows",
    lambda spark: max(
        1, _get_advisory_partition_bytes(spark) // (4 * _SHUFFLED_ROW_BYTES)
    ),
)

# Maximum input bytes per streaming micro-batch.
BATCH_BYTES = SizeSetting(
    "spark.mailtide.batchBytes", lambda spark: 16 * 1024 * MEGABYTE
)
