"""Readership trends over time.

The window functions here run on rows already aggregated by month, week or day, so partition size
is bounded by the date range regardless of how many events a contact has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    product,
    sequence,
    struct,
    transform,
)

from mailtide.functions.times import calendar_months_between
from mailtide.functions.values import flag, ratio
from mailtide.operators.shapes import fill_grid
from mailtide.plans.campaign_facts import (
    FULL_EXTRACT_RANGE,
    SendDateRange,
    filter_by_event_type,
)
from mailtide.plans.reports.loyalty import count_monthly_opens
from mailtide.schemas import CLICKED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.sources.periods import EXTRACTED_SPAN, Period

LAPSE_CUTOFF = date(2023, 1, 1)


def _get_active_months(
    events: DataFrame, campaigns: DataFrame, send_range: SendDateRange
) -> DataFrame:
    """Return monthly open counts, excluding the null month produced by unparseable send times."""
    return count_monthly_opens(events, campaigns, send_range).filter(
        col("month").isNotNull()
    )


def _month_sequence(start: Column, end: Column) -> Column:
    return transform(
        sequence(lit(0), calendar_months_between(start, end)),
        lambda n: add_months(start, n),
    )


def fill_missing_months(
    events: DataFrame, campaigns: DataFrame, send_range: SendDateRange, period: Period
) -> DataFrame:
    """Return one row per month of `period` for each contact who opened in it, with `total` defaulting to 0."""
    start = lit(period.start_date.replace(day=1))
    end = lit(period.end_date)
    return (
        count_monthly_opens(events, campaigns, send_range)
        .filter(col("month").between(start, end))
        .groupBy("contact_id")
        .agg(map_from_entries(collect_list(struct("month", "total"))).alias("totals"))
        .withColumn("month", explode(_month_sequence(start, end)))
        .select(
            "contact_id",
            "month",
            coalesce(col("totals")[col("month")], lit(0)).alias("total"),
        )
    )


def build_contact_month_series(
    events: DataFrame,
    campaigns: DataFrame,
    send_range: SendDateRange = FULL_EXTRACT_RANGE,
) -> DataFrame:
    """Build each reader's gap-filled monthly opens with monthly change, 3-month moving average and running total."""
    contact_window = Window.partitionBy("contact_id").orderBy("month")
    return fill_missing_months(
        events, campaigns, send_range, Period(send_range.first, send_range.last)
    ).withColumns(
        {
            "total_change": col("total") - lag("total").over(contact_window),
            "average_3": avg("total").over(contact_window.rowsBetween(-2, 0)),
            "running_total": F.sum("total").over(
                contact_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def compute_cohort_retention(
    events: DataFrame,
    campaigns: DataFrame,
    send_range: SendDateRange = FULL_EXTRACT_RANGE,
) -> DataFrame:
    """Compute monthly retention for cohorts of readers grouped by their first active month."""
    cohorts = (
        _get_active_months(events, campaigns, send_range)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("contact_id"))
        )
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct("month", "count"))).alias("active"),
            F.max("month").alias("last_month"),
        )
        .withColumn("last_month", F.max("last_month").over(Window.partitionBy()))
    )
    cohort_month = col("cohort_month")
    active_by_month = col("active")
    months_since_start = _month_sequence(cohort_month, col("last_month"))
    return (
        cohorts.select(
            "*", posexplode(months_since_start).alias("months_since", "month")
        )
        .select(
            "cohort_month",
            "months_since",
            active_by_month[cohort_month].alias("cohort_size"),
            coalesce(active_by_month[col("month")], lit(0)).alias("active_contacts"),
        )
        .withColumn("retention", ratio("active_contacts", "cohort_size"))
    )


def _with_silent_months(active_months: DataFrame) -> DataFrame:
    """Add `silent_months`, the count of inactive months since the contact's previous active month (null if none)."""
    previous_month = lag("month").over(
        Window.partitionBy("contact_id").orderBy("month")
    )
    return active_months.withColumn(
        "silent_months", calendar_months_between(previous_month, col("month")) - 1
    )


def compute_open_streaks(
    events: DataFrame,
    campaigns: DataFrame,
    send_range: SendDateRange = FULL_EXTRACT_RANGE,
) -> DataFrame:
    """Count each reader's streaks of consecutive active months and find the longest (most recent on ties)."""
    streak_id = F.sum("silent_months").over(
        Window.partitionBy("contact_id").orderBy("month")
    )
    streaks = (
        _with_silent_months(_get_active_months(events, campaigns, send_range))
        .fillna({"silent_months": 0})
        .withColumn("streak", streak_id)
        .groupBy("contact_id", "streak")
        .agg(
            count("*").cast("int").alias("longest_months"),
            F.min("month").alias("streak_start"),
            F.max("month").alias("streak_end"),
            F.max("silent_months").alias("gap"),
        )
    )
    return (
        streaks.groupBy("contact_id")
        .agg(
            count("*").cast("int").alias("streaks"),
            F.max(struct("longest_months", "streak_start", "streak_end")).alias(
                "longest"
            ),
            F.max("gap").alias("longest_gap"),
        )
        .select("contact_id", "streaks", "longest.*", "longest_gap")
    )


def compute_reader_lifecycle(
    events: DataFrame,
    campaigns: DataFrame,
    send_range: SendDateRange = FULL_EXTRACT_RANGE,
) -> DataFrame:
    """Count active readers (split into new, retained and returned) and lost readers per calendar month."""
    inactive_months = col("silent_months")
    metrics = {
        "active_contacts": count("*"),
        "new_contacts": count_if(inactive_months.isNull()),
        "retained": count_if(inactive_months == 0),
        "returned": count_if(inactive_months > 0),
    }
    monthly_metrics = (
        _with_silent_months(_get_active_months(events, campaigns, send_range))
        .groupBy(col("month").alias("busy_month"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    # Fill gaps: each active month also generates zero-count rows for the months before the next active one.
    active_month = col("busy_month")
    fill_until = coalesce(
        add_months(lead(active_month).over(Window.orderBy(active_month)), -1),
        active_month,
    )
    filled_metrics = (
        monthly_metrics.withColumn("until", fill_until)
        .withColumn("month", explode(_month_sequence(active_month, col("until"))))
        .select(
            "month",
            *[
                (col(name) * flag(col("month") == active_month)).alias(name)
                for name in metrics
            ],
        )
    )
    previous_active_count = lag("active_contacts", default=0).over(
        Window.orderBy("month")
    )
    return filled_metrics.withColumn("lost", previous_active_count - col("retained"))


def count_rolling_active_readers(
    events: DataFrame,
    period: Period = EXTRACTED_SPAN,
    window_sizes: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Count exact distinct readers over trailing windows of `window_sizes` days for each day of `period`.

    For a w-day window, each active day starts an interval that ends w days later or on the contact's
    next active day, whichever comes first. A contact's intervals never overlap, so they can be counted
    by start date and length, and only those counts are exploded to the days they cover. `stickiness`
    is the count for the shortest window divided by the count for the longest.
    """
    day = col("day")
    active_days = (
        filter_by_event_type(events, OPENED, CLICKED)
        .select("contact_id", col("event_time").cast("date").alias("day"))
        .filter(
            day.between(
                date_sub(lit(period.start_date), max(window_sizes) - 1), period.end_date
            )
        )
        .distinct()
    )
    days_to_next = datediff(
        lead(day).over(Window.partitionBy("contact_id").orderBy(day)), day
    )
    intervals = (
        active_days.withColumn("lasts", least(days_to_next, lit(max(window_sizes))))
        .groupBy(day, "lasts")
        .count()
    )

    interval_days = intervals.withColumn(
        "age", explode(sequence(lit(0), col("lasts") - 1))
    ).select(
        date_add(day, "age").alias("report_date"),
        *[
            (col("count") * flag(col("age") < size)).alias(f"readers_{size}d")
            for size in window_sizes
        ],
    )
    reader_counts = fill_grid(
        interval_days.filter(period.holds(col("report_date"))),
        report_date=period.days(),
    )
    return reader_counts.withColumn(
        "stickiness",
        ratio(f"readers_{min(window_sizes)}d", f"readers_{max(window_sizes)}d"),
    )


def estimate_reader_survival(
    events: DataFrame, cutoff: date = LAPSE_CUTOFF
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of reader lifetime, in weeks from first to last open.

    A reader whose last open is before `cutoff` has lapsed; the others are still active and right-censored.
    """
    day = col("event_time").cast("date")
    lifetimes = (
        filter_by_event_type(events, OPENED)
        .groupBy("contact_id")
        .agg(
            floor(datediff(F.max(day), F.min(day)) / 7)
            .cast("int")
            .alias("lifetime_weeks"),
            (F.max(day) < cutoff).alias("has_lapsed"),
        )
        .groupBy("lifetime_weeks")
        .agg(
            count_if("has_lapsed").alias("lapsed"),
            count_if(~col("has_lapsed")).alias("censored"),
        )
    )
    at_risk = F.sum(col("lapsed") + col("censored")).over(
        Window.orderBy(desc("lifetime_weeks"))
    )
    survival = product(1 - ratio("lapsed", "at_risk")).over(
        Window.orderBy("lifetime_weeks")
    )
    curve = lifetimes.select(
        "lifetime_weeks", at_risk.alias("at_risk"), "lapsed", "censored"
    )
    return curve.withColumn("survival", survival)


def run_contact_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each reader's monthly opens and add trend metrics."""
    dataset = Dataset(spark, data_dir)
    return build_contact_month_series(dataset.events, dataset.campaigns)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readers in each monthly cohort are active in later months."""
    dataset = Dataset(spark, data_dir)
    return compute_cohort_retention(dataset.events, dataset.campaigns)


def run_open_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reader's longest streak of consecutive months with an open."""
    dataset = Dataset(spark, data_dir)
    return compute_open_streaks(dataset.events, dataset.campaigns)


def run_reader_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lost readers per month."""
    dataset = Dataset(spark, data_dir)
    return compute_reader_lifecycle(dataset.events, dataset.campaigns)


def run_rolling_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active readers for every day."""
    return count_rolling_active_readers(Dataset(spark, data_dir).events)


def run_reader_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reader lifetime, treating readers who are still active as censored."""
    return estimate_reader_survival(Dataset(spark, data_dir).events)
