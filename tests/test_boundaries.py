"""Hand-computed boundary and tie-breaking cases for the jobs, independent of their SQL definitions."""

import math
from datetime import date, datetime, timedelta

import pytest

from mailtide.operators.shapes import literal_table
from mailtide.plans.audiences.targeting import score_contacts
from mailtide.plans.audits.distortions import (
    reconcile_loyalty_report,
    find_monitoring_mailboxes,
)
from mailtide.plans.audits.extracts import find_campaign_edits
from mailtide.plans.audits.service_health import (
    summarize_retry_success,
    find_throttling_episodes,
)
from mailtide.plans.models.late_opens import forecast_final_opens
from mailtide.plans.reports.campaigns import detect_open_rate_drops
from mailtide.plans.reports.clicks import compute_human_click_counts, top_links
from mailtide.plans.reports.habits import (
    find_best_send_hour,
    compute_rates_by_send_frequency,
    build_reading_sessions,
)
from mailtide.plans.reports.lists import (
    compute_account_engagement,
    decompose_open_rate_change,
)
from mailtide.plans.reports.readership import compute_open_streaks
from tests.support import (
    assert_rows_equal,
    campaign,
    event,
    create_df,
    make_campaign_item,
    page,
    stats,
)


def timestamp_after_start(**offset):
    return datetime(2022, 6, 1) + timedelta(**offset)


def make_campaign_events(campaign_id, recipient_ids, opener_ids, event_time):
    return [event("delivered", n, campaign_id, event_time) for n in recipient_ids] + [
        event("opened", n, campaign_id, event_time) for n in opener_ids
    ]


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, "mail_events", rows)


def test_session_gap_of_thirty_minutes_is_inclusive(events):
    times = [
        timestamp_after_start(),
        timestamp_after_start(minutes=30),
        timestamp_after_start(minutes=60, microseconds=1),
    ]
    sessions_df = build_reading_sessions(
        events(*[event("opened", 1, 5, time) for time in times])
    )
    assert_rows_equal(
        sessions_df,
        [(1, 1, times[0], times[1], 2, 0, 1), (1, 2, times[2], times[2], 1, 0, 1)],
    )


def test_send_frequency_includes_one_week_boundary_and_excludes_simultaneous_sends(
    events,
):
    times = [
        timestamp_after_start(),
        timestamp_after_start(hours=168),
        timestamp_after_start(hours=168),
        timestamp_after_start(hours=336, microseconds=1),
    ]
    rates_df = compute_rates_by_send_frequency(
        events(*[event("delivered", 1, n, time) for n, time in enumerate(times)])
    )
    assert_rows_equal(rates_df.select("pressure", "sends"), [(0, 2), (1, 2)])


def test_instant_click_threshold_of_ten_seconds_is_inclusive(events):
    third_click_times = {
        5: timestamp_after_start(seconds=10),
        6: timestamp_after_start(seconds=10, microseconds=1),
        7: timestamp_after_start(microseconds=-1),
    }
    rows = [
        event("delivered", 1, n, timestamp_after_start()) for n in third_click_times
    ]
    rows += [
        event("clicked", 1, n, timestamp_after_start(), link)
        for n in third_click_times
        for link in "ab"
    ]
    rows += [event("clicked", 1, n, time, "c") for n, time in third_click_times.items()]
    assert_rows_equal(
        compute_human_click_counts(events(*rows)),
        [(5, 1, 1, 0), (6, 1, 0, 1), (7, 1, 0, 1)],
    )


def test_open_rate_baseline_looks_back_at_most_twenty_eight_days(events):
    unopened_rows = [
        row
        for day in (0, 28, 29)
        for row in make_campaign_events(
            10 + day, range(16), [], timestamp_after_start(days=day)
        )
    ]
    drops_df = detect_open_rate_drops(
        events(
            *make_campaign_events(1, range(16), range(16), timestamp_after_start()),
            *unopened_rows,
        )
    )
    assert_rows_equal(
        drops_df, [(38, date(2022, 6, 29), 16, 0, 0.5, -8 / math.sqrt(4))]
    )


def test_top_links_breaks_ties_by_clicks_then_code_point(events):
    clicks = [
        (1, "z", None),
        (2, "z", None),
        (1, "y", 9),
        (1, "a", None),
        (1, "B", 1),
        (3, "", 50),
    ]
    ranked_df = top_links(
        events(
            *[
                event("clicked", n, 5, link=link, count=count)
                for n, link, count in clicks
            ]
        )
    )
    assert_rows_equal(
        ranked_df,
        [(5, 1, "z", 2, 2, 1.0), (5, 2, "y", 1, 9, 0.5), (5, 3, "B", 1, 1, 0.5)],
    )


def test_streak_tie_resolves_to_latest_across_year_boundary(spark, events):
    months = ["2022-01", "2022-02", "2022-05", "2022-12", "2023-01"]
    campaigns_df = create_df(
        spark,
        "campaigns",
        [campaign(n, f"{month}-15") for n, month in enumerate(months)],
    )
    streaks_df = compute_open_streaks(
        events(*[event("opened", 1, n) for n in range(5)]), campaigns_df
    )
    assert_rows_equal(streaks_df, [(1, 3, 2, date(2022, 12, 1), date(2023, 1, 1), 6)])


def test_best_send_hour_picks_earliest_on_tie_and_falls_back_below_five_opens(events):
    open_hours = {1: [9, 9, 7, 7, 20], 2: [20, 20, 9, 3]}
    rows = [
        event("opened", contact_id, n, timestamp_after_start(hours=hour))
        for contact_id in open_hours
        for n, hour in enumerate(open_hours[contact_id])
    ]
    assert_rows_equal(
        find_best_send_hour(events(*rows)), [(1, 5, "own", 7), (2, 4, "overall", 9)]
    )


def test_tied_values_get_same_score(events):
    open_counts = {1: 1, 2: 1, 3: 1, 4: 2, 5: 3}
    rows = [
        event("opened", contact_id, n, timestamp_after_start(days=contact_id // 2))
        for contact_id in open_counts
        for n in range(open_counts[contact_id])
    ]
    scores_df = score_contacts(events(*rows)).select(
        "contact_id", "recency_score", "frequency_score", "click_score"
    )
    assert_rows_equal(
        scores_df,
        [(1, 1, 1, 1), (2, 2, 1, 1), (3, 2, 1, 1), (4, 4, 4, 1), (5, 4, 5, 1)],
    )


def test_campaign_edits_list_columns_that_differ_from_latest_version(spark):
    versions = [
        make_campaign_item(5),
        make_campaign_item(5),
        make_campaign_item(5, name="New", testSent=None),
    ]
    pages = [
        page(n, 1, 0, 100, {"campaigns": [version, make_campaign_item(6)]})
        for n, version in enumerate(versions)
    ]
    edits_df = find_campaign_edits(create_df(spark, "campaign_pages", pages))
    assert_rows_equal(
        edits_df.select("name", "sightings", "changed_columns"),
        [("Letter", 2, "name,test_sent")],
    )


def test_retry_success_counts_only_retries_of_unanswered_requests(spark):
    statuses = {1: [429, 429, 200, 500, 200], 2: [429, 200], 3: [None, 404]}
    log_rows = [
        stats(10 * contact_id + n, contact_id, {}, status)
        for contact_id in statuses
        for n, status in enumerate(statuses[contact_id])
    ]
    assert_rows_equal(
        summarize_retry_success(create_df(spark, "stats_responses", log_rows * 2)),
        [
            ("throttled", 2, 2, 1, 0.5),
            ("throttled", 3, 1, 1, 1.0),
            ("timeout", 2, 1, 0, 0.0),
        ],
    )


def test_throttling_episode_gap_of_one_minute_is_inclusive(spark):
    log_rows = [
        stats(n, n % 2, None, 429, fetched_at=timestamp_after_start(seconds=second))
        for n, second in enumerate([0, 60, 120, 181, 182])
    ]
    assert_rows_equal(
        find_throttling_episodes(create_df(spark, "stats_responses", log_rows * 2)),
        [(timestamp_after_start(), timestamp_after_start(seconds=120), 3, 2)],
    )


def test_each_reconciliation_step_corrects_one_counting_error(spark, events):
    campaign_rows = [
        campaign(month, f"2022-{month:02}-15") for month in range(1, 13)
    ] * 2 + [campaign(0, "2022-12-31T09:00")]
    opens = [
        event("opened", contact_id, month)
        for month in range(1, 13)
        for contact_id in [1] * 3 + [2] * 5
    ]
    reconciled_df = reconcile_loyalty_report(
        events(*opens, event("opened", 3, 0)),
        create_df(spark, "campaigns", campaign_rows),
    )
    assert_rows_equal(
        reconciled_df.select("counting", "contacts_opened", "every_month_5"),
        [
            ("1_as_reported", 2, 2),
            ("2_campaigns_once", 2, 1),
            ("3_opens_once", 2, 0),
            ("4_calendar_bounds", 3, 0),
        ],
    )


def test_flags_monitoring_mailbox_at_eighty_percent_of_campaigns(events):
    audiences = [[1, 2], [1, 2], [1, 2], [1], [3]]
    rows = [
        row
        for n, contact_ids in enumerate(audiences)
        for row in make_campaign_events(
            n, contact_ids, contact_ids, timestamp_after_start()
        )
    ]
    assert_rows_equal(find_monitoring_mailboxes(events(*rows)), [(1, 4, 4, 0.8, 0.5)])


def test_shared_contact_counts_toward_both_accounts(spark, events):
    contacts_df = literal_table(
        spark,
        [(1, 1), (1, 1), (1, 2), (2, 2), (3, 9)],
        "account_id long, contact_id long",
    )
    engagement_df = compute_account_engagement(
        contacts_df,
        events(*make_campaign_events(5, [1, 2], [2, 9], timestamp_after_start())),
    )
    assert_rows_equal(
        engagement_df,
        [(1, 2, 2, 1, 0, 2, 0.5), (2, 1, 1, 1, 0, 1, 1.0), (3, 1, 0, 0, 0, 0, None)],
    )


def test_open_rate_change_decomposes_into_mix_and_behaviour_effects(events):
    april, may, june = (datetime(2022, month, 1) for month in (4, 5, 6))
    rows = [
        *make_campaign_events(1, [1], [1], april),
        *make_campaign_events(2, [1, 2], [2], may),
        *make_campaign_events(3, [1, 3], [1, 3], june),
    ]
    changes_df = decompose_open_rate_change(events(*rows)).filter(
        "rate_change IS NOT NULL"
    )
    assert_rows_equal(
        changes_df,
        [(may.date(), 2, 0.5, -0.5, -0.5, 0.0), (june.date(), 2, 1.0, 0.5, 0.0, 0.5)],
    )


def test_forecasts_pending_opens_from_mature_sends_at_same_age(events):
    mature_rows = [
        *make_campaign_events(1, range(5), [0], timestamp_after_start()),
        event("opened", 1, 1, timestamp_after_start(hours=6)),
    ]
    recent_rows = [
        *make_campaign_events(2, range(9), [], timestamp_after_start(days=9)),
        event("opened", 0, 2, timestamp_after_start(days=9, hours=2)),
    ]
    assert_rows_equal(
        forecast_final_opens(events(*mature_rows, *recent_rows), horizon_hours=24),
        [(2, 9, 1, 8, 2.0, 3 / 9)],
    )
