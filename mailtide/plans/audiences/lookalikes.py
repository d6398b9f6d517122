"""Similarity jobs for campaigns with overlapping recipients and readers with overlapping opens."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mailtide.operators.joins import skew_join
from mailtide.operators.similarity import SimilarityThreshold, SimilarSets
from mailtide.plans.sends import get_contact_campaign_pairs
from mailtide.schemas import DELIVERED, OPENED
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize_with_cleanup

AUDIENCE_SIMILARITY = SimilarityThreshold(Fraction(3, 4), min_shared=5)
READER_SIMILARITY = SimilarityThreshold(Fraction(7, 10), min_size=10)


def _build_audience_sets(
    events: DataFrame, threshold: SimilarityThreshold
) -> SimilarSets:
    return SimilarSets(
        get_contact_campaign_pairs(events, DELIVERED).select(
            "campaign_id", "contact_id"
        ),
        threshold,
    )


def similar_campaign_audiences(
    events: DataFrame, threshold: SimilarityThreshold = AUDIENCE_SIMILARITY
) -> DataFrame:
    """Return all pairs of campaigns with similar audiences, along with their exact overlap."""
    pairs = materialize_with_cleanup(
        events.sparkSession,
        lambda: _build_audience_sets(events, threshold).exact_pairs(),
    )
    return pairs.toDF("campaign_a", "campaign_b", "shared_contacts", "similarity")


def mailing_series(
    events: DataFrame, threshold: SimilarityThreshold = AUDIENCE_SIMILARITY
) -> DataFrame:
    """Cluster campaigns into series by audience similarity, using the lowest campaign id as the series id.

    The service does not export mailing lists, but list membership changes slowly, so campaigns sent
    to the same list form a connected component.
    """
    components = materialize_with_cleanup(
        events.sparkSession, lambda: _build_audience_sets(events, threshold).chains()
    )
    labelled = components.toDF("campaign_id", "chain")
    series = labelled.groupBy("chain").agg(
        F.min("campaign_id").alias("series_id"), count("*").alias("series_size")
    )
    return skew_join(labelled, series, "chain").drop("chain")


def approx_lookalike_readers(
    events: DataFrame, threshold: SimilarityThreshold = READER_SIMILARITY
) -> DataFrame:
    """Return pairs of readers who opened similar sets of campaigns.

    Every returned pair is verified exactly; at the default threshold about 3 in 1,000 may be missed.
    """
    opens = get_contact_campaign_pairs(events, OPENED)
    pairs = materialize_with_cleanup(
        events.sparkSession, lambda: SimilarSets(opens, threshold).likely_pairs()
    )
    return pairs.toDF("contact_a", "contact_b", "shared_campaigns", "similarity")


def run_similar_campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of campaigns delivered to nearly the same recipients."""
    return similar_campaign_audiences(Dataset(spark, data_dir).events)


def run_mailing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer mailing lists by clustering campaigns with nearly the same recipients."""
    return mailing_series(Dataset(spark, data_dir).events)


def run_approx_lookalike_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of readers who opened nearly the same campaigns."""
    return approx_lookalike_readers(Dataset(spark, data_dir).events)
