"""K-core and maximum coverage analysis of the reader-campaign graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, desc, explode, lit

from mailtide.operators.graphs import bipartite_core
from mailtide.operators.joins import SkewJoiner
from mailtide.operators.shapes import literal_table
from mailtide.plans.sends import get_contact_campaign_pairs
from mailtide.schemas import OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize


def core_readership(events: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the contacts and campaigns in the k-core (k = `min_degree`) of the bipartite graph of opens."""
    members = create_map(lit("contact"), "contact_id", lit("campaign"), "campaign_id")
    return (
        bipartite_core(get_contact_campaign_pairs(events, OPENED), min_degree)
        .select(explode(members).alias("member_type", "member_id"))
        .groupBy("member_type", "member_id")
        .agg(count("*").alias("core_links"))
    )


def select_max_coverage_campaigns(
    events: DataFrame, max_campaigns: int = 10
) -> DataFrame:
    """Greedily select up to `max_campaigns` campaigns, each adding the most readers not yet covered."""
    readers = materialize(get_contact_campaign_pairs(events, OPENED))
    selections = []
    selected_ids = []
    covered_count = 0
    uncovered = readers
    with SkewJoiner(readers, "contact_id") as joiner:
        for pick_number in range(1, max_campaigns + 1):
            gains = uncovered.groupBy("campaign_id").agg(count("*").alias("gain"))
            best = gains.orderBy(desc("gain"), "campaign_id").first()
            if best is None:
                break
            covered_count += best.gain
            selections.append((pick_number, best.campaign_id, best.gain, covered_count))
            selected_ids.append(best.campaign_id)
            covered_contacts = readers.filter(
                col("campaign_id").isin(selected_ids)
            ).select("contact_id")
            uncovered = joiner.join(covered_contacts, "left_anti")
    schema = "pick_number int, campaign_id bigint, new_readers bigint, covered_readers bigint"
    return literal_table(events.sparkSession, selections, schema)


def run_core_readership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core readership by iteratively pruning infrequent readers and rarely opened campaigns."""
    return core_readership(Dataset(spark, data_dir).events)


def run_best_campaign_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten campaigns for a best-of mailing, greedily maximizing reader coverage."""
    return select_max_coverage_campaigns(Dataset(spark, data_dir).events)
