"""Full refresh of the event and campaign tables in one run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from mailtide.functions.text import CITY_TAG
from mailtide.operators.shapes import union_all
from mailtide.plans.campaign_facts import REPORT_YEAR, FULL_EXTRACT_RANGE, SendDateRange
from mailtide.plans.loading.exports import (
    TableExtract,
    extract_campaigns,
    extract_events,
    load,
)
from mailtide.plans.reports.loyalty import (
    active_months,
    loyalty_by_segment,
    monthly_opens,
)
from mailtide.plans.reports.segments import reach_by_segment
from mailtide.sources.dataset import Dataset
from mailtide.sources.periods import Period
from mailtide.storage.tables import publish


def _refresh_table(extract: TableExtract, target: Dataset) -> DataFrame:
    rows_before = target.read_or_empty(extract.table_name).count()
    load_result = load(extract, target)
    return target.read_or_empty(extract.table_name).agg(
        lit(extract.table_name).alias("table_name"),
        lit(rows_before).cast("long").alias("rows_before"),
        lit(load_result.loaded.count).cast("long").alias("rows_extracted"),
        lit(load_result.rejected.count).cast("long").alias("rows_rejected"),
        lit(load_result.replaced).alias("replaced"),
        count("*").alias("rows_after"),
        count_distinct("campaign_id").alias("distinct_campaigns"),
    )


def full_refresh(
    source: Dataset, periods: Sequence[Period], target: Dataset
) -> DataFrame:
    """Reload the events and then the campaigns of `target`, and return load metrics per table.

    Each table is replaced independently and is left unchanged if its extract is empty.
    """
    event_metrics_df = _refresh_table(extract_events(source, periods), target)
    campaign_metrics_df = _refresh_table(extract_campaigns(source), target)
    return event_metrics_df.unionByName(campaign_metrics_df)


def load_if_complete(
    load_name: str, extract: TableExtract, target: Dataset
) -> DataFrame:
    """Publish `extract` only if it is non-empty with no unanswered requests; return a one-row summary."""
    rows_before = target.read_or_empty(extract.table_name).count()
    load_result = load(extract, target, require_complete=True)
    outcome = (
        "failed"
        if load_result.unanswered.count
        else "replaced" if load_result.replaced else "empty"
    )
    return target.read_or_empty(extract.table_name).agg(
        lit(load_name).alias("load_name"),
        lit(load_result.unanswered.count).cast("long").alias("unanswered"),
        lit(outcome).alias("outcome"),
        lit(rows_before).cast("long").alias("rows_before"),
        count("*").alias("rows_after"),
    )


def write_reports(
    dataset: Dataset,
    output_dir: str,
    send_range: SendDateRange = REPORT_YEAR,
    monthly_send_range: SendDateRange = FULL_EXTRACT_RANGE,
    tag: str = CITY_TAG,
) -> dict[str, DataFrame]:
    """Publish the four standard reports under `output_dir` and return the written data, keyed by name.

    Monthly opens cover `monthly_send_range`; the other reports cover `send_range`. A loyal reader
    must open in every month of `send_range`. Subjects containing `tag` define the city segment.
    """
    events = dataset.read_or_empty("mail_events")
    campaigns = dataset.read_or_empty("campaigns")
    reports = {
        "monthly_opens": monthly_opens(events, campaigns, monthly_send_range),
        "active_months": active_months(events, campaigns, send_range),
        "loyalty_by_segment": loyalty_by_segment(
            events, campaigns, send_range, required_months=send_range.months, tag=tag
        ),
        "reach_by_segment": reach_by_segment(events, campaigns, send_range, tag),
    }
    return {
        name: publish(report_df, f"{output_dir}/{name}")
        for name, report_df in reports.items()
    }


def refresh_and_report(
    source: Dataset, periods: Sequence[Period], target: Dataset
) -> DataFrame:
    """Reload both tables, write the standard reports to `target/reports`, and return a summary per segment."""
    load(extract_events(source, periods), target)
    load(extract_campaigns(source), target)
    reports = write_reports(target, f"{target.folder}/reports")
    return (
        reports["reach_by_segment"]
        .join(reports["loyalty_by_segment"], "segment", "full")
        .fillna(0)
    )


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload copies of both stored tables, events first, and return load metrics per table."""
    source = Dataset(spark, data_dir)
    return full_refresh(
        source, source.periods(), source.scratch_copy("mail_events", "campaigns")
    )


def run_guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload copies of the events, sent campaigns and recalled campaigns, requiring complete extracts."""
    source = Dataset(spark, data_dir)
    extracts = {
        "events": extract_events(source, source.periods()),
        "campaigns": extract_campaigns(source),
        "recalled_campaigns": extract_campaigns(source, status="recalled"),
    }
    return union_all(
        load_if_complete(name, extract, source.scratch_copy(extract.table_name))
        for name, extract in extracts.items()
    )


def run_refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables from raw responses and write the four standard reports."""
    source = Dataset(spark, data_dir)
    return refresh_and_report(source, source.periods(), Dataset.scratch(spark))
