"""Tests for physical plan properties that matter only at scale and are not covered by result checks."""

import re
from unittest.mock import patch

import pytest

from mailtide.catalog import jobs
from mailtide.plans.reports.loyalty import loyalty_by_segment
from mailtide.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    configured,
)
from mailtide.sources.dataset import Dataset
from tests.support import get_physical_plan, list_scratch_parquet_dirs


def test_loyalty_report_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    plan = get_physical_plan(jobs()["loyalty_by_segment"](spark, awkward_dir))
    assert "EqualTo(event_type,opened)" in plan
    assert "GreaterThanOrEqual(sent_raw,2022-01-01)" in plan
    assert (
        "ReadSchema: struct<contact_id:bigint,campaign_id:bigint,event_type:string>"
        in plan
    )
    assert (
        "ReadSchema: struct<campaign_id:bigint,sent_raw:string,subject:string>" in plan
    )


@pytest.mark.parametrize("name", ["loyalty_by_segment", "reach_by_segment"])
def test_small_lookup_from_large_table_is_broadcast_without_sampling_events(
    spark, data_root, name
):
    conf = {
        SMALL_INPUT_BYTES.key: "20k",
        HOT_KEY_ROWS.key: "3",
        BROADCAST_BYTES.key: "1m",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf), patch.object(
        type(spark.range(0)), "sample"
    ) as sample_mock:
        plan = get_physical_plan(jobs()[name](spark, str(data_root / "sf0.01")))
    assert not sample_mock.called
    assert plan.count("mail_events.parquet") == 1
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_stored_events_are_partition_pruned_by_event_type(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    plan = get_physical_plan(
        loyalty_by_segment(
            dataset.scratch_copy("mail_events").events, dataset.campaigns
        )
    )
    assert re.search(r"PartitionFilters: .*event_type.*opened", plan)


@pytest.mark.parametrize(
    "name", ["normalize_events", "period_overlap_audit", "refresh_diff"]
)
def test_response_bodies_are_parsed_once_without_python_udfs(spark, awkward_dir, name):
    plan = get_physical_plan(jobs()[name](spark, awkward_dir))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["paging_audit", "plan_page_requests"])
def test_listing_jobs_do_not_reparse_page_json(spark, awkward_dir, name):
    assert "from_json(" not in get_physical_plan(jobs()[name](spark, awkward_dir))


def test_funnel_scans_only_opens_after_materializing_sends(spark, awkward_dir):
    plan = get_physical_plan(jobs()["segment_funnel"](spark, awkward_dir))
    assert (
        plan.count("mail_events.parquet") == 1 and "EqualTo(event_type,opened)" in plan
    )


def test_top_links_are_limited_before_the_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(jobs()["top_links"](spark, awkward_dir)),
    )


def test_click_attribution_reads_materialized_timeline(spark, awkward_dir):
    assert "mail_events.parquet" not in get_physical_plan(
        jobs()["click_attribution"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name", ["similar_campaign_audiences", "mailing_series", "approx_lookalike_readers"]
)
def test_set_similarity_keeps_only_its_result_in_scratch_space(
    spark, awkward_dir, name
):
    existing_dirs = list_scratch_parquet_dirs(spark)
    jobs()[name](spark, awkward_dir).collect()
    assert len(list_scratch_parquet_dirs(spark) - existing_dirs) == 1
