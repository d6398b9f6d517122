"""Test that streaming results are independent of arrival order, batch boundaries, restarts and replays."""

import dataclasses
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from mailtide import settings
from mailtide.cli import STREAMING_TABLES
from mailtide.plans.loading.exports import export_events
from mailtide.plans.loading.merges import purge_contacts, reload_period
from mailtide.plans.reports.loyalty import monthly_opens
from mailtide.session import ROCKSDB_STATE_SETTINGS
from mailtide.settings import configured
from mailtide.sources.dataset import Dataset
from mailtide.storage.changelog import ChangeLog
from mailtide.streaming.live_table import ReplacedSourceError
from tests import awkward_data
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    event,
    get_physical_plan,
    collect_rows,
    stats,
    read_parquet_as_text,
    write_tables,
)

STREAMING_JOB_SOURCES = {
    "load_events": "stats_responses",
    "extract_progress": "stats_responses",
    "upsert_campaigns": "campaign_pages",
}


class StreamingJobHarness:
    """Write input files for a streaming job and recreate the job on each run to simulate a restart."""

    def __init__(self, spark, base_dir, job):
        self.spark, self.job = spark, job
        self.data_dir = base_dir / "data"
        self.out = str(base_dir / "out")
        self.table = STREAMING_JOB_SOURCES.get(job, "mail_events")

    def deliver(self, rows):
        write_tables(self.data_dir, **{self.table: rows})

    def live_table(self):
        return STREAMING_TABLES[self.job](Dataset(self.spark, self.data_dir), self.out)

    def after(self, *rows):
        self.deliver(rows)
        return self.live_table().catch_up()

    def crash_before_committing(self):
        table = self.live_table()

        def write_then_crash(batch_df, batch_id):
            table.apply_batch(batch_df, batch_id)
            raise ConnectionError("stopped on purpose")

        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            dataclasses.replace(table, apply_batch=write_then_crash).catch_up()


@pytest.mark.sweep
@pytest.mark.parametrize("job", STREAMING_TABLES)
def test_compacted_micro_batches_match_reference_result(spark, tmp_path, job):
    harness = StreamingJobHarness(spark, tmp_path, job)
    tables = awkward_data.tables()
    write_tables(harness.data_dir, campaigns=tables["campaigns"])
    rows, num_batches = tables[harness.table], 18
    for i in range(num_batches):
        harness.deliver(
            rows[i * len(rows) // num_batches : (i + 1) * len(rows) // num_batches]
        )
    with configured(spark, {settings.BATCH_BYTES.key: "1"}):
        result_df = harness.live_table().catch_up()

    assert list(tmp_path.glob("out/*/*0-*15-*"))
    assert_matches_definition(result_df, f"stream_{job}", harness.data_dir)


def test_newer_response_supersedes_older_even_without_events(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "load_events")
    payload = {
        "opened": [{"campaignId": 5, "eventTime": "2022-06-01"}, {"campaignId": 5}]
    }
    assert_rows_equal(
        harness.after(stats(2, 1, payload), stats(9, 1, None, 500)),
        [(2, *event("opened", 1, 5))],
    )
    assert_rows_equal(harness.after(stats(3, 1, {})), [])
    assert_rows_equal(harness.after(stats(1, 1, payload), stats(2, 1, payload)), [])
    assert "missing_time" in read_parquet_as_text(f"{harness.out}/rejected")


def test_late_engagement_retracts_resend_candidate_and_earlier_delivery_restores_it(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "resend_candidates")
    assert_rows_equal(
        harness.after(
            event("delivered", 1, 5, "2022-06-10"), event("opened", 2, 5, "2022-06-13")
        ),
        [],
    )
    assert_rows_equal(
        harness.after(event("opened", 2, 5, "2022-07-01")),
        [(1, 5, datetime(2022, 6, 10), datetime(2022, 6, 13))],
    )
    assert_rows_equal(harness.after(event("clicked", 1, 5, "2022-06-13")), [])
    restored_df = harness.after(event("delivered", 1, 5, "2022-06-01"))
    assert_rows_equal(restored_df, [(1, 5, datetime(2022, 6, 1), datetime(2022, 6, 4))])


def test_late_click_merges_two_bursts_across_midnight(spark, tmp_path):
    def timestamp(offset_seconds):
        return datetime(2022, 6, 1) + timedelta(seconds=offset_seconds)

    def make_clicks(offset_seconds, links):
        return [
            event("clicked", 1, 5, timestamp(offset_seconds), link) for link in links
        ]

    harness = StreamingJobHarness(spark, tmp_path, "click_bursts")
    assert_rows_equal(
        harness.after(*make_clicks(-1, "abc"), *make_clicks(3, "ad")),
        [(1, timestamp(-1), timestamp(-1), 3, 3)],
    )
    assert_rows_equal(
        harness.after(event("opened", 1, 5)), [(1, timestamp(-1), timestamp(-1), 3, 3)]
    )
    assert_rows_equal(
        harness.after(*make_clicks(1, [None])), [(1, timestamp(-1), timestamp(3), 6, 4)]
    )


def test_new_stream_reads_current_table_state_after_each_load(spark, tmp_path):
    data = Dataset(spark, write_tables(tmp_path / "data", **awkward_data.tables()))
    table = data.stored("mail_events")
    expected_results = []
    loads = [
        lambda: purge_contacts(
            table, spark.range(1, 3).toDF("contact_id"), str(tmp_path / "erased")
        ),
        lambda: reload_period(table, data.periods()[0], data.stats_responses),
        lambda: export_events(data, data.periods(), data),
    ]
    for i, run_load in enumerate(loads):
        run_load()
        expected_results.append(
            collect_rows(monthly_opens(data.events, data.campaigns))
        )
        assert_rows_equal(
            STREAMING_TABLES["monthly_opens"](data, str(tmp_path / str(i))).catch_up(),
            expected_results[-1],
        )
    assert expected_results[0] and not any(
        contact_id in (1, 2) for contact_id, *_ in expected_results[0]
    )
    with pytest.raises(ReplacedSourceError):
        STREAMING_TABLES["monthly_opens"](data, str(tmp_path / "0")).catch_up()


def test_quarantine_is_independent_of_batch_boundaries(spark, tmp_path):
    older_response = stats(1, 1, {"opened": [{"campaignId": 5}]})
    newer_response = stats(2, 1, {})
    harness = StreamingJobHarness(spark, tmp_path, "load_events")
    assert_rows_equal(harness.after(older_response, newer_response), [])
    assert read_parquet_as_text(f"{harness.out}/rejected").count("missing_time") == 1


def test_stream_uses_rocksdb_state_store_in_unconfigured_session(spark, tmp_path):
    unconfigured_session = spark.newSession()
    assert not any(
        unconfigured_session.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS
    )
    StreamingJobHarness(unconfigured_session, tmp_path, "daily_activity").after(
        event("opened", 1, 5)
    )
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


@pytest.mark.parametrize("batches", [4, pytest.param(20, marks=pytest.mark.sweep)])
@pytest.mark.parametrize("job", ["click_bursts", "resend_candidates"])
def test_late_event_does_not_trigger_full_history_scan(
    spark, tmp_path, monkeypatch, job, batches
):
    harness = StreamingJobHarness(spark, tmp_path, job)
    row_counts = []
    original_read = ChangeLog.read

    def read_and_count(log, before_batch=None, where=None):
        df = original_read(log, before_batch, where)
        if before_batch:
            assert "(day," in get_physical_plan(df).partition("PushedFilters")[2]
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(ChangeLog, "read", read_and_count)
    for batch_id in range(batches):
        on_time_events = [
            event("clicked", n, 5, datetime(2022, 2, 1) + timedelta(10 * batch_id), "a")
            for n in range(200)
        ]
        harness.deliver(
            [
                *on_time_events,
                event("clicked", 1_000 + batch_id, 5, datetime(2022, 2, 1), "a"),
            ]
        )
    with configured(spark, {settings.BATCH_BYTES.key: "1"}):
        harness.live_table().catch_up()
    assert len(row_counts) == batches - 1 and max(row_counts) < 20
