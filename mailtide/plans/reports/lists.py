"""Contact list health reports: engagement per account and the effect of list ageing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lag, lit

from mailtide.functions.times import month_start, calendar_months_between
from mailtide.functions.values import flag, ratio
from mailtide.operators.joins import skew_join
from mailtide.plans.campaign_facts import filter_by_event_type
from mailtide.plans.sends import sends
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import scan_contacts


def compute_account_engagement(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each account's open rate and its counts of listed contacts, recipients, openers and clickers."""
    per_contact = (
        sends(events)
        .groupBy("contact_id")
        .agg(
            count("*").alias("sends"),
            count_if("opened").alias("opened_sends"),
            bool_or("clicked").alias("clicked"),
        )
    )
    return (
        skew_join(
            contacts.select("account_id", "contact_id").distinct(),
            per_contact,
            "contact_id",
            "left",
        )
        .groupBy("account_id")
        .agg(
            count("*").alias("contacts_listed"),
            count("sends").alias("contacts_reached"),
            count_if(col("opened_sends") > 0).alias("contacts_opened"),
            count_if("clicked").alias("contacts_clicked"),
            coalesce(F.sum("sends"), lit(0)).alias("sends"),
            ratio(F.sum("opened_sends"), F.sum("sends")).alias("open_rate"),
        )
    )


def decompose_open_rate_change(
    events: DataFrame, tenure_boundaries: Sequence[int] = (1, 3, 6)
) -> DataFrame:
    """Decompose each month's change in open rate into an audience mix effect and a behaviour effect.

    Contacts are banded by months since their first email, with a new band starting at each of
    `tenure_boundaries`. `mix_effect` is the change due to each band's share of sends, and
    `behaviour_effect` is the change due to within-band open rates (Kitagawa, 1955). The two sum to
    `rate_change`, which is relative to the previous month with sends.
    """
    tenure = calendar_months_between(
        F.min("month").over(Window.partitionBy("contact_id")), col("month")
    )
    bands = range(len(tenure_boundaries) + 1)
    monthly_stats = (
        sends(filter_by_event_type(events, DELIVERED, OPENED))
        .groupBy("contact_id", month_start(col("sent_at")).alias("month"))
        .agg(count("*").alias("sent"), count_if("opened").alias("opened"))
        .withColumn(
            "band", sum(flag(tenure >= boundary) for boundary in tenure_boundaries)
        )
        .groupBy("month")
        .agg(
            F.sum("sent").alias("sends"),
            ratio(F.sum("opened"), F.sum("sent")).alias("open_rate"),
            *[
                F.sum(col("sent") * flag(col("band") == band)).alias(f"sent_{band}")
                for band in bands
            ],
            *[
                F.sum(col("opened") * flag(col("band") == band)).alias(f"opened_{band}")
                for band in bands
            ],
        )
    )
    month_window = Window.orderBy("month")
    mix_effect = lit(0.0)
    for band in bands:
        share = ratio(f"sent_{band}", "sends")
        rate = ratio(f"opened_{band}", f"sent_{band}")
        prev_share = lag(share).over(month_window)
        prev_rate = lag(rate).over(month_window)
        mix_effect += (share - prev_share) * coalesce(
            (rate + prev_rate) / 2, rate, prev_rate, lit(0.0)
        )
    rate_change = col("open_rate") - lag("open_rate").over(month_window)
    effects = [rate_change.alias("rate_change"), mix_effect.alias("mix_effect")]
    decomposition = monthly_stats.select("month", "sends", "open_rate", *effects)
    return decomposition.withColumn(
        "behaviour_effect", col("rate_change") - col("mix_effect")
    )


def run_account_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accounts by contact list reach and engagement."""
    dataset = Dataset(spark, data_dir)
    return compute_account_engagement(
        scan_contacts(dataset.contact_pages), dataset.events
    )


def run_open_rate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in open rate into list ageing and behaviour effects."""
    return decompose_open_rate_change(Dataset(spark, data_dir).events)
