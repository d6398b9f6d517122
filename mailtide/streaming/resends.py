"""Incremental tracking of resend candidates: emails still unread after a wait window following delivery.

Events are aggregated by contact, campaign and day into the first delivery and the first and last
reaction (open or click). A window of at least a day contains a reaction if and only if it contains some
day's first or last reaction, so results stay exact with at most one aggregate per send and day.

A batch re-evaluates only the sends it contains, using the aggregates within the wait window of its
own days. The verdict for a send's earliest delivery takes precedence, with ties resolved in favor of
"read" over "unread". This is how a late-arriving reaction retracts a candidate.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_add,
    exists,
    explode,
    lit,
    sequence,
    struct,
)

from mailtide.functions.times import HOUR, seconds
from mailtide.operators.shapes import empty_table
from mailtide.plans.sends import SEND_KEY, event_time_for
from mailtide.schemas import CLICKED, DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.changelog import ChangeLog, aggregate_by
from mailtide.storage.scratch import create_workspace
from mailtide.streaming.history import in_affected_buckets
from mailtide.streaming.live_table import LiveTable

_merge_daily_aggregates = aggregate_by(
    [*SEND_KEY, "day"],
    first_delivery=F.min,
    first_reaction=F.min,
    last_reaction=F.max,
    last_event=F.max,
)
_merge_max_event_time = aggregate_by([], last_event=F.max)


def _aggregate_by_send_and_day(events: DataFrame) -> DataFrame:
    return _merge_daily_aggregates(
        events.select(
            *SEND_KEY,
            col("event_time").cast("date").alias("day"),
            event_time_for(DELIVERED).alias("first_delivery"),
            event_time_for(OPENED, CLICKED).alias("first_reaction"),
            event_time_for(OPENED, CLICKED).alias("last_reaction"),
            col("event_time").alias("last_event"),
        )
    )


def _evaluate_resend_status(daily_aggregates: DataFrame, wait_hours: int) -> DataFrame:
    sends = daily_aggregates.groupBy(*SEND_KEY).agg(
        F.min("first_delivery").alias("delivered_at"),
        concat(collect_list("first_reaction"), collect_list("last_reaction")).alias(
            "reactions"
        ),
    )
    is_read = exists(
        "reactions",
        lambda reaction_time: reaction_time.between(col("delivered_at"), col("due_at")),
    )
    return (
        sends.filter(col("delivered_at").isNotNull())
        .withColumn("due_at", col("delivered_at") + seconds(wait_hours * HOUR))
        .select(
            *SEND_KEY,
            struct("delivered_at", "due_at", (~is_read).alias("unread")).alias(
                "verdict"
            ),
        )
    )


def stream_resend_candidates(
    events: DataFrame, output_dir: str, wait_hours: int = 72
) -> LiveTable:
    """Track emails with no open or click within `wait_hours` of delivery, once event time passes that deadline."""
    if wait_hours < 24:
        raise ValueError("wait_hours must be at least 24, the span of a stored cell")
    spark = events.sparkSession
    wait_days = math.ceil(wait_hours / 24)
    empty_aggregates = _aggregate_by_send_and_day(empty_table(spark, events.schema))
    daily_log = ChangeLog(
        spark,
        f"{output_dir}/cells",
        empty_aggregates.schema,
        _merge_daily_aggregates,
        cluster_by=["day"],
    )
    max_event_time_log = ChangeLog(
        spark,
        f"{output_dir}/clock",
        _merge_max_event_time(empty_aggregates).schema,
        _merge_max_event_time,
    )
    verdict_log = ChangeLog(
        spark,
        f"{output_dir}/verdicts",
        _evaluate_resend_status(empty_aggregates, wait_hours).schema,
        aggregate_by(SEND_KEY, verdict=F.min),
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_aggregates = daily_log.append(_aggregate_by_send_and_day(batch), batch_id)
        offsets = new_aggregates.withColumn(
            "offset", explode(sequence(lit(-wait_days), lit(wait_days)))
        )
        history_filter = (
            in_affected_buckets(offsets.withColumn("day", date_add("day", "offset")))
            if batch_id
            else None
        )
        history = daily_log.read(before_batch=batch_id, where=history_filter).join(
            new_aggregates, SEND_KEY, "left_semi"
        )
        verdict_log.append(
            _evaluate_resend_status(new_aggregates.unionByName(history), wait_hours),
            batch_id,
        )
        max_event_time_log.append(_merge_max_event_time(new_aggregates), batch_id)

    def read_candidates() -> DataFrame:
        verdicts = verdict_log.read().select(*SEND_KEY, "verdict.*")
        return verdicts.filter(
            col("unread") & (col("due_at") < max_event_time_log.read().scalar())
        ).drop("unread")

    return LiveTable(events, output_dir, apply_batch, read_candidates)


def run_stream_resend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming deliveries with opens and clicks, and list emails still unread after three days."""
    events = Dataset(spark, data_dir).stream("mail_events")
    return stream_resend_candidates(
        events, create_workspace(spark, "live-resends")
    ).catch_up()
