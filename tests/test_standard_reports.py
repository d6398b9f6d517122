"""Tests for the four standard reports against hand-calculated results."""

from datetime import date

import pytest

from mailtide.plans.campaign_facts import SendDateRange
from mailtide.plans.reports.loyalty import (
    active_months,
    loyalty_by_segment,
    monthly_opens,
)
from mailtide.plans.reports.segments import reach_by_segment
from tests.support import assert_rows_equal, campaign, event, create_df, collect_rows

NEWS = list(range(1, 13))
CITY = list(range(101, 113))
(
    LAST_DAY_TIMED,
    UTC_DECEMBER,
    LAST_DAY_BARE,
    TOO_LATE,
    OTHER_CASE,
    NEAR_MISS,
    TOO_EARLY,
    TWICE,
) = range(201, 209)
UNKNOWN_CAMPAIGN_ID = 999

OPENS_BY_CONTACT = {
    1: NEWS * 5,
    2: NEWS,
    3: NEWS[:11],
    4: NEWS * 3 + CITY * 2,
    5: [*NEWS, UTC_DECEMBER],
    6: [LAST_DAY_TIMED, TOO_LATE, TOO_EARLY, UNKNOWN_CAMPAIGN_ID],
    7: [LAST_DAY_BARE, OTHER_CASE, NEAR_MISS],
    8: [1],
    9: [TWICE],
}
DELIVERIES_BY_CONTACT = {
    1: [1, 1, 2],
    4: [1, 101],
    6: [LAST_DAY_TIMED, UNKNOWN_CAMPAIGN_ID],
    10: [OTHER_CASE],
}


@pytest.fixture(scope="module")
def tables(spark):
    campaigns = [
        *[
            campaign(campaign_id, f"2022-{campaign_id:02d}-15T09:00:00.000Z")
            for campaign_id in NEWS
        ],
        *[
            campaign(
                campaign_id,
                f"2022-{campaign_id - 100:02d}-16T09:00:00.000Z",
                "News for {{ contact.VILLE }}",
            )
            for campaign_id in CITY
        ],
        campaign(LAST_DAY_TIMED, "2022-12-31T09:00:00.000Z"),
        campaign(UTC_DECEMBER, "2022-01-01T00:30:00.000+01:00"),
        campaign(LAST_DAY_BARE, "2022-12-31"),
        campaign(TOO_LATE, "2023-03-12T09:00:00.000Z"),
        campaign(OTHER_CASE, "2022-06-01T09:00:00.000Z", "CONTACT.ville"),
        campaign(NEAR_MISS, "2022-06-02T09:00:00.000Z", "contact_VILLE"),
        campaign(TOO_EARLY, "2021-12-31T09:00:00.000Z"),
        *[campaign(TWICE, "2022-07-01T09:00:00.000Z")] * 2,
    ]
    # Event times and counts are chosen to produce incorrect results if a report uses them.
    events = [
        event(event_type, contact_id, campaign_id, "2023-02-01", count=9)
        for event_type, campaigns_by_contact in {
            "opened": OPENS_BY_CONTACT,
            "delivered": DELIVERIES_BY_CONTACT,
            "clicked": {11: [1]},
        }.items()
        for contact_id, campaign_ids in campaigns_by_contact.items()
        for campaign_id in campaign_ids
    ]
    return create_df(spark, "mail_events", events), create_df(
        spark, "campaigns", campaigns
    )


def test_monthly_opens_returns_sorted_row_counts_by_send_month(tables):
    rows = collect_rows(monthly_opens(*tables))
    assert rows == sorted(rows)
    totals = {
        contact_id: [row[2] for row in rows if row[0] == contact_id]
        for contact_id in OPENS_BY_CONTACT
    }
    assert list(totals.values()) == [
        [5] * 12,
        [1] * 12,
        [1] * 11,
        [5] * 12,
        [1] * 13,
        [1],
        [2, 1],
        [1],
        [2],
    ]
    assert (5, date(2021, 12, 1), 1, 1, 0) in rows
    assert (4, date(2022, 3, 1), 5, 1, 1) in rows


def test_active_months_aggregates_across_segments(tables):
    expected = [
        (1, 12, 12),
        (2, 12, 0),
        (3, 11, 0),
        (4, 12, 12),
        (5, 13, 0),
        (7, 2, 0),
        (8, 1, 0),
        (9, 1, 0),
    ]
    assert_rows_equal(active_months(*tables), expected)


def test_loyalty_requires_exactly_twelve_months_within_a_segment(tables):
    assert_rows_equal(
        loyalty_by_segment(*tables), [("ACTU", 8, 3, 1), ("VILLE", 2, 1, 0)]
    )


def test_loyalty_accepts_custom_thresholds_and_months(tables):
    result_df = loyalty_by_segment(
        *tables,
        SendDateRange(date(2022, 2, 1), date(2022, 4, 1)),
        [3],
        required_months=2,
    )
    assert result_df.columns == ["segment", "contacts_opened", "every_month_3"]
    assert_rows_equal(result_df, [("ACTU", 5, 2), ("VILLE", 1, 0)])


def test_reach_counts_distinct_recipients(tables):
    assert_rows_equal(reach_by_segment(*tables), [(2, "ACTU"), (2, "VILLE")])


def test_calendar_bounds_include_last_day_and_exclude_previous_utc_year(tables):
    date_range = SendDateRange(date(2022, 1, 1), date(2022, 12, 31), "calendar")
    assert_rows_equal(
        reach_by_segment(*tables, date_range), [(3, "ACTU"), (2, "VILLE")]
    )
    assert_rows_equal(
        loyalty_by_segment(*tables, date_range), [("ACTU", 9, 4, 1), ("VILLE", 2, 1, 0)]
    )
