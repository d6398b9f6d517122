"""Request paths of the mailing service API, relative to its base URL."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

# Path templates for a page of contacts, a page of sent campaigns and a single contact's statistics.
CONTACT_PAGE = "contacts?limit=%s&offset=%s"
CAMPAIGN_PAGE = "emailCampaigns?status=sent&limit=%s&offset=%s"
CONTACT_STATS = "contacts/%s/campaignStats?startDate=%s&endDate=%s"


def endpoint(path_template: str, *columns: str) -> Column:
    """Format `path_template` with the values of `columns`. Several times faster than `format_string`."""
    prefix, *suffixes = map(lit, path_template.split("%s"))
    parts = [
        concat(col(name).cast("string"), suffix)
        for name, suffix in zip(columns, suffixes, strict=True)
    ]
    return concat(prefix, *parts)


def stats_endpoint() -> Column:
    """Build the statistics path from a row's `contact_id`, `start_date` and `end_date`."""
    return endpoint(CONTACT_STATS, "contact_id", "start_date", "end_date")
