"""Schemas for the stored tables, response logs and API JSON response bodies."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()

DELIVERED, OPENED, CLICKED = EVENT_TYPES = ("delivered", "opened", "clicked")


def table(*, optional: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a table schema whose columns are non-nullable unless listed in `optional`."""
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns in `schema`."""
    return [field.name for field in schema if not field.nullable]


def _json_struct(**fields: DataType) -> StructType:
    return table(optional=fields.keys(), **fields)


def _json_struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_json_struct(**fields))


MAIL_EVENTS = table(
    contact_id=LONG,
    campaign_id=LONG,
    event_count=LONG,
    event_time=UTC_TIME,
    link=TEXT,
    event_type=TEXT,
    optional=("event_count", "link"),
)

# Deduplication key: rows that match on these columns are the same event, even if `event_count` differs.
EVENT_KEY = ("contact_id", "campaign_id", "event_type", "event_time", "link")

CAMPAIGNS = table(
    campaign_id=LONG,
    name=TEXT,
    sent_raw=TEXT,
    subject=TEXT,
    test_sent=BOOLEAN,
    campaign_type=TEXT,
    status=TEXT,
    optional=("test_sent",),
)

EXTRACT_PERIODS = table(start_date=DATE, end_date=DATE)

PAGE_REQUEST_KEY = ("account_id", "page_offset", "page_limit")
PAGE_LOG = table(
    response_id=LONG,
    account_id=LONG,
    page_offset=LONG,
    page_limit=INT,
    fetched_at=UTC_TIME,
    http_status=INT,
    body=TEXT,
    optional=("http_status", "body"),
)

STATS_REQUEST_KEY = ("contact_id", "start_date", "end_date")
STATS_LOG = table(
    response_id=LONG,
    contact_id=LONG,
    start_date=DATE,
    end_date=DATE,
    fetched_at=UTC_TIME,
    http_status=INT,
    body=TEXT,
    optional=("http_status", "body"),
)

# The body schemas act as allowlists: the parser skips IP addresses, email addresses and any other
# field not declared here, so those fields never reach a table.
CONTACT_PAGE_BODY = _json_struct(count=LONG, contacts=_json_struct_array(id=LONG))

CAMPAIGN_PAGE_BODY = _json_struct(
    count=LONG,
    campaigns=_json_struct_array(
        id=LONG,
        name=TEXT,
        sentDate=TEXT,
        subject=TEXT,
        testSent=BOOLEAN,
        type=TEXT,
        status=TEXT,
    ),
)

STATS_BODY = _json_struct(
    delivered=_json_struct_array(campaignId=LONG, eventTime=TEXT),
    opened=_json_struct_array(campaignId=LONG, count=LONG, eventTime=TEXT),
    clicked=_json_struct_array(
        campaignId=LONG, links=_json_struct_array(count=LONG, eventTime=TEXT, url=TEXT)
    ),
)

# A staged row is either an event (valid or invalid) with its request and lineage, or a request with no events.
_REQUEST_FIELDS = {"contact_id": LONG, "start_date": DATE, "end_date": DATE}
_EVENT_FIELDS = {
    "campaign_id": LONG,
    "event_count": LONG,
    "event_time": UTC_TIME,
    "link": TEXT,
    "event_type": TEXT,
}
_LINEAGE_FIELDS = {
    "response_id": LONG,
    "item_index": INT,
    "link_index": INT,
    "time_raw": TEXT,
    "reason": TEXT,
}
STAGED_EVENTS = table(
    **_REQUEST_FIELDS,
    **_EVENT_FIELDS,
    **_LINEAGE_FIELDS,
    optional=[*_EVENT_FIELDS, *_LINEAGE_FIELDS]
)

TABLE_SCHEMAS = {
    "mail_events": MAIL_EVENTS,
    "campaigns": CAMPAIGNS,
    "extract_periods": EXTRACT_PERIODS,
    "contact_pages": PAGE_LOG,
    "campaign_pages": PAGE_LOG,
    "stats_responses": STATS_LOG,
}
