"""Paginated listings of contacts and campaigns.

Each account is paginated separately. A probe request for one item returns the total count, and the
items are read from pages at offsets 0, page_size, 2 * page_size and so on, below that total.
"""

import dataclasses
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from mailtide import schemas
from mailtide.functions import endpoints
from mailtide.functions.values import ceil_div
from mailtide.operators.joins import skew_join
from mailtide.operators.shapes import explode_range
from mailtide.sources.dataset import Dataset
from mailtide.sources.responses import decoded, get_request_outcomes
from mailtide.storage.scratch import materialize

SENT = "sent"

# Maps API campaign fields to table column names.
CAMPAIGN_FIELDS = {
    "id": "campaign_id",
    "name": "name",
    "sentDate": "sent_raw",
    "subject": "subject",
    "testSent": "test_sent",
    "type": "campaign_type",
    "status": "status",
}


@dataclass(frozen=True)
class Collection:
    """A paginated API collection. `name` is the array field of the response body that contains its items."""

    name: str
    log_table: str
    page_size: int
    path_format: str
    body_schema: StructType

    def endpoint(self) -> Column:
        """Build the request path from a row's `page_limit` and `page_offset`."""
        return endpoints.endpoint(self.path_format, "page_limit", "page_offset")

    def pages_for(self, total: Column) -> Column:
        """Return the page count for `total` items, or 0 if the total is null or not positive."""
        return when(total > 0, ceil_div(total, self.page_size)).otherwise(0)


# The two paginated collections and their page sizes.
CONTACTS = Collection(
    "contacts", "contact_pages", 1000, endpoints.CONTACT_PAGE, schemas.CONTACT_PAGE_BODY
)
CAMPAIGNS = Collection(
    "campaigns",
    "campaign_pages",
    100,
    endpoints.CAMPAIGN_PAGE,
    schemas.CAMPAIGN_PAGE_BODY,
)
COLLECTIONS = (CONTACTS, CAMPAIGNS)


def build_probe_requests(accounts: DataFrame) -> DataFrame:
    """Build a single-item request per account to fetch its total item count."""
    return accounts.select(
        "account_id",
        lit(0).cast("long").alias("page_offset"),
        lit(1).alias("page_limit"),
    )


@dataclass(frozen=True)
class Listing:
    """The pagination state and items of one collection, derived from its page request `outcomes`."""

    outcomes: DataFrame
    collection: Collection

    @classmethod
    def from_log(cls, response_log: DataFrame, collection: Collection) -> Self:
        """Build a listing from a log of page responses."""
        return cls(
            get_request_outcomes(
                response_log, schemas.PAGE_REQUEST_KEY, collection.body_schema
            ),
            collection,
        )

    def materialized(self) -> Self:
        """Return a copy with `outcomes` materialized, so response bodies are parsed only once across queries."""
        return dataclasses.replace(self, outcomes=materialize(self.outcomes))

    def accounts(self) -> DataFrame:
        """Return the distinct `account_id` values that were requested."""
        return self.outcomes.select("account_id").distinct()

    def totals(self) -> DataFrame:
        """Return the total count from each account's probe as `announced` (null if the probe never succeeded)."""
        probes = self.outcomes.filter(
            (col("page_offset") == 0) & (col("page_limit") == 1)
        )
        return probes.select("account_id", col("payload.count").alias("announced"))

    def page_requests(self) -> DataFrame:
        """Build the page requests needed to cover each account's reported total."""
        page_size = self.collection.page_size
        pages = explode_range(
            self.totals(), self.collection.pages_for(col("announced")), "page"
        )
        return pages.select(
            "account_id",
            (col("page") * page_size).alias("page_offset"),
            lit(page_size).alias("page_limit"),
        )

    def with_answered(self, requests: DataFrame) -> DataFrame:
        """Add `endpoint` and an `answered` flag to page or probe `requests`, which must be distinct."""
        return requests.join(
            self.outcomes, list(schemas.PAGE_REQUEST_KEY), "left"
        ).select(
            *requests.columns,
            self.collection.endpoint().alias("endpoint"),
            col("response_id").isNotNull().alias("answered"),
        )

    def unanswered(self) -> DataFrame:
        """Return the account and `endpoint` of each probe and page request still needed to complete the listing."""
        required_requests = build_probe_requests(self.accounts()).unionByName(
            self.page_requests()
        )
        return (
            self.with_answered(required_requests)
            .filter(~col("answered"))
            .select("account_id", "endpoint")
        )

    def pages(self) -> DataFrame:
        """Return the fetched pages with offsets below the `announced` total, each with its own `count` and `items`."""
        page_size = self.collection.page_size
        offset = col("page_offset")
        is_page = (
            (col("page_limit") == page_size) & (offset >= 0) & (offset % page_size == 0)
        )
        pages = self.outcomes.filter(is_page & col("response_id").isNotNull()).select(
            "account_id",
            "page_offset",
            "response_id",
            "payload.count",
            col("payload")[self.collection.name].alias("items"),
        )
        pages_with_totals = skew_join(
            pages, self.totals(), "account_id", keys_like=self.outcomes
        )
        return pages_with_totals.filter(offset < col("announced"))

    def items(self) -> DataFrame:
        """Return one row per `item`, with its page and its `item_index` within that page."""
        exploded_items = posexplode("items").alias("item_index", "item")
        return self.pages().select(
            "account_id", "page_offset", "response_id", exploded_items
        )


def load_listings(dataset: Dataset) -> list[Listing]:
    """Load a dataset's contact and campaign listings, materialized so that each is parsed only once."""
    return [
        Listing.from_log(dataset.read(collection.log_table), collection).materialized()
        for collection in COLLECTIONS
    ]


def get_listed_contacts(listing: Listing) -> DataFrame:
    """Return the ID and position of every contact in a listing. Contacts are not deduplicated."""
    contacts = listing.items().select(
        "account_id", "page_offset", "item_index", col("item.id").alias("contact_id")
    )
    return contacts.filter(col("contact_id").isNotNull())


def scan_contacts(
    contact_pages: DataFrame, page_size: int = CONTACTS.page_size
) -> DataFrame:
    """Extract the ID and position of every contact from a log of contact pages."""
    return get_listed_contacts(
        Listing.from_log(
            contact_pages, dataclasses.replace(CONTACTS, page_size=page_size)
        )
    )


def _parse_campaign_items(items: DataFrame) -> DataFrame:
    """Flatten each campaign `item` into columns and list null required fields in `missing_fields` (empty if none)."""
    item = col("item")
    required = schemas.required_columns(schemas.CAMPAIGNS)
    missing = [
        when(item[field].isNull(), field)
        for field, name in CAMPAIGN_FIELDS.items()
        if name in required
    ]
    columns = {name: item[field] for field, name in CAMPAIGN_FIELDS.items()}
    return items.withColumns(
        {**columns, "missing_fields": concat_ws(",", *missing)}
    ).drop("item")


def get_listed_campaigns(listing: Listing) -> DataFrame:
    """Return every campaign in a listing, valid or not, with its position and `missing_fields`."""
    return _parse_campaign_items(listing.items())


def extract_campaign_versions(campaign_pages: DataFrame) -> DataFrame:
    """Extract valid campaigns and their lineage from all successful responses, including probes and superseded pages."""
    # With a non-outer explode, Spark would add a filter for empty arrays and parse each body again to evaluate it.
    exploded_items = posexplode_outer("payload.campaigns").alias("item_index", "item")
    items = decoded(campaign_pages, CAMPAIGNS.body_schema).select(
        "response_id", "fetched_at", exploded_items
    )
    valid_campaigns = _parse_campaign_items(items).filter(col("missing_fields") == "")
    return valid_campaigns.select(
        *schemas.CAMPAIGNS.names, "response_id", "item_index", "fetched_at"
    )


def select_valid_campaigns(
    listed_campaigns: DataFrame, status: str = SENT
) -> DataFrame:
    """Return the campaigns with all required fields and the given `status`, using the campaign table's columns."""
    is_valid = (col("missing_fields") == "") & (col("status") == status)
    return listed_campaigns.filter(is_valid).select(*schemas.CAMPAIGNS.names)


def rejected_campaigns(listed_campaigns: DataFrame) -> DataFrame:
    """Return the lineage and `missing_fields` of each campaign that lacks a required field."""
    invalid_campaigns = listed_campaigns.filter(col("missing_fields") != "")
    return invalid_campaigns.select(
        "response_id", "item_index", "account_id", "campaign_id", "missing_fields"
    )


def scan_campaigns(
    campaign_pages: DataFrame, status: str = SENT, page_size: int = CAMPAIGNS.page_size
) -> DataFrame:
    """Extract valid campaigns with the given `status` from a log of campaign pages. IDs are not deduplicated."""
    listing = Listing.from_log(
        campaign_pages, dataclasses.replace(CAMPAIGNS, page_size=page_size)
    )
    return select_valid_campaigns(get_listed_campaigns(listing), status)
