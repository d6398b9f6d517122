"""Contact-level targeting: engagement scores, suppression lists and holdout groups."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    shiftright,
    when,
    xxhash64,
)

from mailtide.functions.times import as_microseconds
from mailtide.functions.values import flag
from mailtide.operators.joins import skew_join
from mailtide.operators.running import (
    exact_percentiles,
    total,
    value_histogram,
    with_running_aggregates,
)
from mailtide.plans.campaign_facts import is_event_type, filter_by_event_type
from mailtide.plans.sends import (
    SEND_KEY,
    get_first_event_times,
    get_send_times,
    event_time_for,
)
from mailtide.schemas import CLICKED, DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize, create_workspace
from mailtide.storage.tables import publish

_QUINTILES = (20, 40, 60, 80)


def score_contacts(events: DataFrame) -> DataFrame:
    """Assign each reader quintile scores from 1 to 5 for recency, frequency and clicks.

    A score increases by one for each exact quintile cutoff the value exceeds, so ties get the same
    score and scoring needs only twelve cutoffs rather than a global ranking of readers.
    """
    readers = materialize(
        filter_by_event_type(events, OPENED, CLICKED)
        .groupBy(*SEND_KEY)
        .agg(
            F.max(event_time_for(OPENED)).alias("last_open"),
            bool_or(is_event_type(CLICKED)).alias("clicked"),
        )
        .groupBy("contact_id")
        .agg(
            F.max("last_open").alias("last_open"),
            count("last_open").alias("campaigns_opened"),
            count_if("clicked").alias("campaigns_clicked"),
        )
        .filter(col("campaigns_opened") > 0)
    )
    metrics = {
        "recency_score": as_microseconds(col("last_open")),
        "frequency_score": col("campaigns_opened"),
        "click_score": col("campaigns_clicked"),
    }
    values = readers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    histogram = value_histogram(values, ["score"], "value")
    quintiles = exact_percentiles(histogram, ["score"], _QUINTILES, block_bits=(36, 18))
    cutoffs = {
        score: score_cutoffs for score, *score_cutoffs in quintiles.take(len(metrics))
    }
    return readers.withColumns(
        {
            score: sum(
                (flag(value > cutoff) for cutoff in cutoffs.get(score, ())), lit(1)
            )
            for score, value in metrics.items()
        }
    )


def find_dormant_contacts(
    events: DataFrame, min_unengaged_sends: int = 10
) -> DataFrame:
    """Return contacts who received at least `min_unengaged_sends` emails since their last open or click, if any."""
    activity = (
        filter_by_event_type(events, OPENED, CLICKED)
        .groupBy("contact_id")
        .agg(F.max("event_time").alias("last_activity"))
    )
    return (
        skew_join(
            get_send_times(events), activity, "contact_id", "left", keys_like=events
        )
        .filter(col("last_activity").isNull() | (col("sent_at") > col("last_activity")))
        .groupBy("contact_id", "last_activity")
        .agg(
            count("*").alias("unheeded_sends"),
            F.min("sent_at").alias("first_unheeded"),
            F.max("sent_at").alias("last_unheeded"),
        )
        .filter(col("unheeded_sends") >= min_unengaged_sends)
    )


def assign_holdout(
    events: DataFrame,
    fraction: Fraction = Fraction(1, 10),
    seed: int = 0,
    min_heavy_opens: int = 5,
) -> DataFrame:
    """Flag `fraction` of the recipients in each engagement stratum as `held_out`, rounded to the nearest contact.

    Contacts with the lowest hash of their id and `seed` are selected, so the sample is reproducible
    and changes little when contacts are added.
    """
    open_count = count("first_open")
    stratum = (
        when(open_count == 0, "none")
        .when(open_count < min_heavy_opens, "light")
        .otherwise("heavy")
    )
    recipients = materialize(
        get_first_event_times(filter_by_event_type(events, DELIVERED, OPENED))
        .groupBy("contact_id")
        .agg(stratum.alias("stratum"), count("sent_at").alias("sends"))
        .filter(col("sends") > 0)
        .drop("sends")
    )
    stratum_sizes = recipients.groupBy("stratum").agg(count("*").alias("size"))
    hashed = skew_join(recipients, stratum_sizes, "stratum").withColumns(
        {"lot": xxhash64("contact_id", lit(seed)), "one": lit(1)}
    )
    ranked = with_running_aggregates(
        hashed,
        ["stratum"],
        [shiftright("lot", 52)],
        ["lot", "contact_id"],
        place=total("one"),
    )
    is_held_out = (col("place") * 2 + 1) * fraction.denominator <= col(
        "size"
    ) * 2 * fraction.numerator
    return ranked.select("contact_id", "stratum", is_held_out.alias("held_out"))


def run_contact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reader from 1 to 5 for recency, frequency and clicks."""
    return score_contacts(Dataset(spark, data_dir).events)


def run_dormant_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the suppression list of contacts who still receive emails but no longer engage."""
    return publish(
        find_dormant_contacts(Dataset(spark, data_dir).events),
        create_workspace(spark, "suppression-list"),
    )


def run_holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible 10% holdout group, stratified by engagement level."""
    return assign_holdout(Dataset(spark, data_dir).events)
