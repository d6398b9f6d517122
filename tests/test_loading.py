"""Tests for the stored output of load jobs, including empty, failed, interrupted and repeated runs."""

import re
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from mailtide.plans.loading import merges, resumable
from mailtide.plans.loading.exports import (
    export_campaigns,
    export_events,
    extract_campaigns,
    extract_events,
)
from mailtide.plans.loading.refresh import load_if_complete
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import scan_campaigns
from mailtide.sources.periods import DEFAULT_PERIODS
from mailtide.sources.statistics import normalize_events
from mailtide.storage.scratch import release_scratch, create_workspace
from mailtide.storage.tables import MONTH_COLUMN, MissingValuesError, StoredTable
from tests.awkward_data import IP_ADDRESS, MAIL_ADDRESS
from tests.support import (
    assert_rows_equal,
    campaign,
    event,
    create_df,
    make_campaign_item,
    page,
    get_physical_plan,
    collect_rows,
    stats,
    read_parquet_as_text,
    write_tables,
)

FIRST, SECOND, THIRD = DEFAULT_PERIODS[:3]
WHEN = datetime(2022, 2, 1, 9)
WHEN_TEXT = "2022-02-01T10:00:00+01:00"

STORED_EVENTS = [
    event("opened", 1, 5, WHEN, count=1),
    event("opened", 2, 5, WHEN),
    event("opened", 2, 5, WHEN),
]
INCOMING_EVENTS = [
    event("delivered", 1, 5, WHEN),
    event("opened", 1, 5, WHEN),
    event("clicked", 1, 5, WHEN, "https://a.example", 2),
    event("clicked", 1, 5, WHEN),
    event("opened", 1, 5, WHEN, count=3),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    contacts = {"count": 2, "contacts": [{"id": 1, "email": MAIL_ADDRESS}, {"id": 2}]}
    campaign_items = [
        make_campaign_item(5),
        make_campaign_item(6, name=None),
        make_campaign_item(7, status="draft"),
    ]
    campaigns = {"count": 3, "campaigns": campaign_items}
    links = [
        {"count": 2, "eventTime": WHEN_TEXT, "url": "https://a.example"},
        {"eventTime": WHEN_TEXT, "url": ""},
    ]
    first_period_stats = {
        "delivered": [
            {"campaignId": 5, "eventTime": WHEN_TEXT},
            {"campaignId": 5, "eventTime": "soon"},
        ],
        "opened": [
            {"campaignId": 5, "count": 0, "eventTime": WHEN_TEXT, "ip": IP_ADDRESS},
            {"ip": IP_ADDRESS},
        ],
        "clicked": [{"campaignId": 5, "links": links}, {"campaignId": 6}],
    }
    source_dir = write_tables(
        tmp_path_factory.mktemp("source"),
        mail_events=STORED_EVENTS,
        campaigns=[campaign(4, "2022-01-05"), campaign(5, "2022-01-06")],
        contact_pages=[page(1, 1, 0, 1, contacts), page(2, 1, 0, 1000, contacts)],
        campaign_pages=[page(1, 1, 0, 1, campaigns), page(2, 1, 0, 100, campaigns)],
        stats_responses=[
            stats(1, 1, first_period_stats),
            stats(2, 2, {}),
            stats(
                3,
                1,
                {"opened": [{"campaignId": 5, "count": 3, "eventTime": WHEN_TEXT}]},
                period=SECOND,
            ),
            stats(4, 2, None, 404, SECOND),
        ],
    )
    return Dataset(spark, source_dir)


@pytest.fixture
def target(spark, source, tmp_path):
    """Return a dataset with stored copies of the source event and campaign tables."""
    dataset = Dataset(spark, tmp_path / "tables")
    for table_name in ("mail_events", "campaigns"):
        dataset.stored(table_name).replace(source.read(table_name))
    return dataset


def test_exports_overwrite_tables_and_report_rejected_rows_and_failed_requests(
    source, target
):
    event_export = export_events(source, [FIRST, SECOND], target)
    campaign_export = export_campaigns(source, target)
    assert_rows_equal(target.events, INCOMING_EVENTS)
    assert_rows_equal(
        event_export.rejected.rows,
        [
            (1, "delivered", 1, None, 1, 5, "soon", "unreadable_time"),
            (1, "opened", 1, None, 1, None, None, "missing_campaign_id"),
        ],
    )
    assert_rows_equal(
        event_export.unanswered.rows,
        [(None, "contacts/2/campaignStats?startDate=2022-04-01&endDate=2022-06-29", 2)],
    )
    assert_rows_equal(
        target.campaigns,
        [(5, "Letter", "2022-05-01T09:00:00Z", "News", True, "classic", "sent")],
    )
    assert_rows_equal(campaign_export.rejected.rows, [(2, 1, 1, 6, "name")])

    written_text = read_parquet_as_text(target.folder)
    assert (
        "soon" in written_text
        and IP_ADDRESS not in written_text
        and MAIL_ADDRESS not in written_text
    )


def test_events_are_written_once(spark, source, target):
    release_scratch(spark)
    export_events(source, [FIRST, SECOND], target)
    scratch_dir = Path(create_workspace(spark, "probe").removeprefix("file:")).parent
    written_text = read_parquet_as_text(target.folder) + read_parquet_as_text(
        scratch_dir
    )
    assert written_text.count("https://a.example") == 1


def test_empty_export_leaves_table_unchanged(source, target):
    assert not export_events(source, [THIRD], target).replaced
    assert_rows_equal(target.events, STORED_EVENTS)


def test_load_if_complete_publishes_only_complete_non_empty_extracts(source, target):
    assert_rows_equal(
        load_if_complete("a", extract_events(source, [FIRST, SECOND]), target),
        [("a", 1, "failed", 3, 3)],
    )
    assert_rows_equal(
        load_if_complete("b", extract_events(source, [FIRST]), target),
        [("b", 0, "replaced", 3, 4)],
    )
    assert_rows_equal(
        load_if_complete("c", extract_campaigns(source, "recalled"), target),
        [("c", 0, "empty", 2, 2)],
    )


def test_crashed_export_resumes_without_reprocessing_completed_periods(
    source, target, tmp_path, monkeypatch
):
    attempted_periods = []
    original_stage_events = resumable.stage_events

    def flaky_stage_events(contacts, periods, responses):
        attempted_periods.extend(periods)
        if attempted_periods == [FIRST, SECOND]:
            raise ConnectionError("storage went away")
        return original_stage_events(contacts, periods, responses)

    def create_export():
        return resumable.ResumableEventExport(
            source, [FIRST, SECOND], target, str(tmp_path / "work")
        )

    monkeypatch.setattr(resumable, "stage_events", flaky_stage_events)
    with pytest.raises(ConnectionError):
        create_export().run()
    assert_rows_equal(target.events, STORED_EVENTS)

    assert create_export().run()
    assert_rows_equal(target.events, INCOMING_EVENTS)
    snapshots = target.stored("mail_events").snapshots()

    assert create_export().run()
    assert attempted_periods == [FIRST, SECOND, SECOND]
    assert target.stored("mail_events").snapshots() == snapshots
    assert_rows_equal(
        create_export().progress(), [(*FIRST, 1, 1, 1, 2, 1), (*SECOND, 2, 0, 1, 0, 1)]
    )


MERGE_OPERATIONS = {
    "upsert_campaigns": lambda table, logs: merges.upsert_campaigns(
        table, scan_campaigns(logs.campaign_pages)
    ),
    "upsert_events": lambda table, logs: merges.upsert_events(
        table, normalize_events(logs.stats_responses)
    ),
    "reload_period": lambda table, logs: merges.reload_period(
        table, FIRST, logs.stats_responses
    ),
}


def get_target_table(job):
    return "campaigns" if job == "upsert_campaigns" else "mail_events"


@pytest.mark.parametrize("job", MERGE_OPERATIONS)
def test_merge_is_idempotent(source, target, job):
    table_name = get_target_table(job)
    merge = MERGE_OPERATIONS[job]
    merge(target.stored(table_name), source)
    first_run_rows = collect_rows(target.read(table_name))
    assert set(first_run_rows) != set(collect_rows(source.read(table_name)))
    merge(target.stored(table_name), source)
    assert_rows_equal(target.read(table_name), first_run_rows)


def test_incremental_merge_rewrites_only_incoming_months_and_reloaded_periods(
    spark, tmp_path
):
    table = Dataset(spark, tmp_path).stored("mail_events")
    february, may, june = (
        event("opened", 1, 5, time)
        for time in (WHEN, "2022-05-31T23:59:59", "2022-06-01")
    )
    updated_june = june._replace(event_count=2)
    next_january = event("opened", 2, 5, "2023-01-01")

    def upsert(*incoming_events, **options):
        return merges.upsert_events(
            table, create_df(spark, "mail_events", incoming_events), **options
        )

    def list_written_months():
        return sorted(
            int(path.name.partition("=")[2])
            for path in Path(table.snapshots()[-1]).glob(f"*/{MONTH_COLUMN}=*")
        )

    upsert(may, may, june)
    assert_rows_equal(
        upsert(updated_june, next_january),
        [(*may, "kept"), (*updated_june, "updated"), (*next_january, "inserted")],
    )
    assert list_written_months() == [202206, 202301]
    assert re.search(
        rf"PartitionFilters: .*{MONTH_COLUMN}.*202206", get_physical_plan(table.read())
    )

    duplicate_opens = {"opened": [{"campaignId": 5, "eventTime": WHEN_TEXT}] * 2}
    merges.reload_period(
        table,
        FIRST,
        create_df(spark, "stats_responses", [stats(1, 1, duplicate_opens)]),
    )
    upsert(next_january)
    assert list_written_months() == [202202, 202301]
    assert_rows_equal(
        upsert(),
        [(*row, "kept") for row in (february, may, updated_june, next_january)],
    )

    null_time_df = create_df(spark, "mail_events", [next_january]).withColumn(
        "event_time", lit(None).cast("timestamp_ntz")
    )
    with pytest.raises(MissingValuesError, match="event_time"):
        merges.upsert_events(table, null_time_df)
    upsert(next_january, most_parts=2)
    assert (
        list_written_months() == [202202, 202205, 202206, 202301]
        and table.part_count() == 1
    )


def test_loads_from_corrupt_log_leave_tables_unchanged(spark, source, target, tmp_path):
    corrupt_source = Dataset(
        spark, shutil.copytree(source.folder, tmp_path / "damaged")
    )
    for log_name in ("stats_responses", "campaign_pages"):
        # Add a deliberately corrupt Parquet file.
        (Path(corrupt_source.plain_path(log_name)) / "part-9999.parquet").write_text(
            "not a Parquet file"
        )

    with pytest.raises(Exception, match="part-9999"):
        export_events(corrupt_source, [FIRST], target)
    for job, merge in MERGE_OPERATIONS.items():
        with pytest.raises(Exception, match="part-9999"):
            merge(target.stored(get_target_table(job)), corrupt_source)
    assert_rows_equal(target.events, STORED_EVENTS)
    assert_rows_equal(target.campaigns, collect_rows(source.campaigns))


def test_purge_removes_rows_from_all_files_and_preserves_erasure_log(
    spark, source, target
):
    table = target.stored("mail_events")
    log_path = f"{target.folder}/erasure_log"
    for _ in range(2):
        assert (
            merges.purge_contacts(
                table, merges.find_deleted_contacts(source.stats_responses), log_path
            )
            == []
        )
        assert_rows_equal(table.read(), STORED_EVENTS[:1])
        assert_rows_equal(
            StoredTable(spark, log_path, merges.ERASURE_LOG).read().drop("snapshot"),
            [(2, 2)],
        )
        assert "'contact_id': 2" not in read_parquet_as_text(table.path)


def test_purge_returns_older_snapshots_it_is_not_allowed_to_delete(
    spark, source, target
):
    reopened_table = Dataset(spark, target.folder).stored("mail_events")
    deleted_contacts = merges.find_deleted_contacts(source.stats_responses)
    (retained_snapshot,) = merges.purge_contacts(
        reopened_table, deleted_contacts, f"{target.folder}/erasure_log"
    )
    assert "'contact_id': 2" in read_parquet_as_text(Path(retained_snapshot))
