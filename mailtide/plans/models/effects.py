"""Campaign open rates adjusted for recipients' propensity to open."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from mailtide.functions.values import flag
from mailtide.operators.joins import SkewJoiner
from mailtide.plans.campaign_facts import filter_by_event_type
from mailtide.plans.sends import SEND_KEY, sends
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import IterationState, materialize


def compute_audience_adjusted_rates(
    events: DataFrame, num_iterations: int = 10, shrinkage: int = 5
) -> DataFrame:
    """Return each campaign's raw open rate and its estimated rate for an average audience.

    An open is modelled as the global mean plus a contact effect plus a campaign effect. Each iteration
    refits all contact effects and then all campaign effects. Each effect is shrunk towards zero as if
    it had `shrinkage` additional sends with an average outcome.
    """
    sends_df = sends(filter_by_event_type(events, DELIVERED, OPENED))
    outcomes_df = materialize(
        sends_df.select(*SEND_KEY, flag(col("opened")).alias("opened"))
    )
    global_mean = outcomes_df.agg(avg("opened")).first()[0] or 0.0
    effect_expr = (
        F.sum(col("opened") - global_mean - col("effect")) / (count("*") + shrinkage)
    ).alias("effect")
    raw_rates_df = outcomes_df.groupBy("campaign_id").agg(
        count("*").alias("sends"), avg("opened").alias("open_rate")
    )

    campaign_effects = IterationState(
        raw_rates_df.select("campaign_id", lit(0.0).alias("effect"))
    )
    with SkewJoiner(outcomes_df, "campaign_id") as campaign_joiner, SkewJoiner(
        outcomes_df, "contact_id"
    ) as contact_joiner:
        for _ in range(num_iterations):
            contact_effects_df = (
                campaign_joiner.join(campaign_effects.rows)
                .groupBy("contact_id")
                .agg(effect_expr)
            )
            campaign_effects.advance(
                contact_joiner.join(contact_effects_df)
                .groupBy("campaign_id")
                .agg(effect_expr)
            )
    adjusted_rates_df = campaign_effects.rows.select(
        "campaign_id", (col("effect") + global_mean).alias("adjusted_rate")
    )
    return raw_rates_df.join(adjusted_rates_df, "campaign_id")


def run_audience_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign open rates, controlling for recipients' propensity to open."""
    return compute_audience_adjusted_rates(Dataset(spark, data_dir).events)
