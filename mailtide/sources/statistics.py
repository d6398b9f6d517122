"""Flatten nested per-contact statistics into event rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from mailtide.functions.times import parse_utc
from mailtide.functions.values import count_or_null, link_or_default
from mailtide.operators.joins import skew_join
from mailtide.schemas import (
    CLICKED,
    DELIVERED,
    EVENT_TYPES,
    MAIL_EVENTS,
    OPENED,
    STAGED_EVENTS,
    STATS_BODY,
    STATS_REQUEST_KEY,
)
from mailtide.sources.periods import Period, explode_periods, matches_any_period
from mailtide.sources.responses import get_answered_requests, get_request_outcomes

COMPLETED = "completed"
FAILED = "failed"
NEVER_ASKED = "never_asked"


def get_answered_stats_requests(stats_log_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each request in a statistics log."""
    return get_answered_requests(stats_log_df, STATS_REQUEST_KEY, STATS_BODY)


def build_request_grid(contacts_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Build one statistics request for each combination of contact row and period."""
    return explode_periods(contacts_df.select("contact_id"), periods)


def scan_contact_stats(
    contacts_df: DataFrame, periods: Sequence[Period], stats_log_df: DataFrame
) -> DataFrame:
    """Return the `request_state`, `response_id` and `payload` for each contact and period."""
    outcomes_df = get_request_outcomes(
        stats_log_df.filter(matches_any_period(periods)), STATS_REQUEST_KEY, STATS_BODY
    )
    state = when(col("response_id").isNotNull(), COMPLETED).otherwise(FAILED)
    # Payloads are already partitioned and sorted by request key, so only the narrow request grid is shuffled.
    states_df = outcomes_df.withColumn("request_state", state).hint("merge")
    joined_df = skew_join(
        build_request_grid(contacts_df, periods), states_df, STATS_REQUEST_KEY, "left"
    )
    return joined_df.fillna({"request_state": NEVER_ASKED})


def _build_event_struct(
    event_type: str,
    item: Column,
    item_index: Column,
    time_raw: Column,
    **fields: Column
) -> Column:
    """Build the struct shared by all three event types. Optional fields default to null."""
    optional_field_types = {
        "link_index": "int",
        "event_count": "long",
        "link": "string",
    }
    return struct(
        lit(event_type).alias("event_type"),
        item_index.alias("item_index"),
        item["campaignId"].alias("campaign_id"),
        time_raw.alias("time_raw"),
        *[
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in optional_field_types.items()
        ],
    )


def _array_or_empty(array: Column) -> Column:
    return coalesce(array, F.array())


def _parse_deliveries(items: Column) -> Column:
    return transform(
        items,
        lambda item, index: _build_event_struct(
            DELIVERED, item, index, item["eventTime"]
        ),
    )


def _parse_opens(items: Column) -> Column:
    def parse_open(item: Column, index: Column) -> Column:
        return _build_event_struct(
            OPENED,
            item,
            index,
            item["eventTime"],
            event_count=count_or_null(item["count"]),
        )

    return transform(items, parse_open)


def _parse_clicks(items: Column) -> Column:
    def parse_links(item: Column, index: Column) -> Column:
        return transform(
            _array_or_empty(item["links"]),
            lambda link, link_index: _build_event_struct(
                CLICKED,
                item,
                index,
                link["eventTime"],
                link_index=link_index,
                event_count=count_or_null(link["count"]),
                link=link_or_default(link["url"]),
            ),
        )

    return flatten(transform(items, parse_links))


_EVENT_PARSERS = {
    DELIVERED: _parse_deliveries,
    OPENED: _parse_opens,
    CLICKED: _parse_clicks,
}


def count_payload_events(payload: Column) -> list[Column]:
    """Count `deliveries`, `opens` and clicked `links`, including invalid ones. Counts are null for a null payload."""
    links = flatten(array_compact(_array_or_empty(payload[CLICKED]["links"])))
    arrays = {
        "deliveries": _array_or_empty(payload[DELIVERED]),
        "opens": _array_or_empty(payload[OPENED]),
        "links": links,
    }
    return [
        when(payload.isNotNull(), size(array).cast("long")).alias(name)
        for name, array in arrays.items()
    ]


def flatten_events(
    requests_df: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    *,
    keep_empty: bool = False
) -> DataFrame:
    """Explode each `payload` into one row per delivery, open and clicked link, including invalid events.

    The other columns of `requests_df` are preserved. `position` is the event's zero-based index
    within its request, and `reason` is the rejection reason, or null for a valid event.
    With `keep_empty`, a request without events produces one row with a null `event_type`.
    """
    events = concat(
        *[
            _EVENT_PARSERS[kind](_array_or_empty(col("payload")[kind]))
            for kind in event_types
        ]
    )
    explode_fn = posexplode_outer if keep_empty else posexplode
    rejection_reason = (
        when(col("event_type").isNull(), None)
        .when(col("campaign_id").isNull(), "missing_campaign_id")
        .when(col("time_raw").isNull(), "missing_time")
        .when(col("event_time").isNull(), "unreadable_time")
    )
    exploded_df = requests_df.select("*", explode_fn(events).alias("position", "event"))
    events_df = exploded_df.select("*", "event.*").drop("payload", "event")
    return events_df.withColumn("event_time", parse_utc(col("time_raw"))).withColumn(
        "reason", rejection_reason
    )


def select_staging_columns(flattened: DataFrame) -> DataFrame:
    """Select the staging columns from `flattened`, retaining `time_raw` values only for rejected events."""
    rejected_time = when(col("reason").isNotNull(), col("time_raw"))
    return flattened.withColumn("time_raw", rejected_time).select(*STAGED_EVENTS.names)


def is_loadable() -> Column:
    """Return whether a flattened row is an event with all required fields populated."""
    return col("campaign_id").isNotNull() & col("event_time").isNotNull()


def select_valid_events(flattened: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid events, selecting `extra_columns` followed by the event table's columns."""
    return flattened.filter(is_loadable()).select(*extra_columns, *MAIL_EVENTS.names)


def rejected_events(flattened: DataFrame) -> DataFrame:
    """Return the invalid events, each with its position in the response and its rejection `reason`."""
    return flattened.filter(col("reason").isNotNull()).select(
        "response_id",
        "event_type",
        "item_index",
        "link_index",
        "contact_id",
        "campaign_id",
        "time_raw",
        "reason",
    )


def normalize_events(
    stats_log_df: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Extract valid events of `event_types` from each request's latest valid response, keeping duplicate events."""
    return select_valid_events(
        flatten_events(get_answered_stats_requests(stats_log_df), event_types)
    )
