"""Per-contact link recommendations.

A contact's clicks measure their site affinity, and clicks across all contacts measure link popularity
within a site. A link's score is its share of its site's clickers times the number of that site's links
the contact clicked. Links from other sites are scored by their share of all clickers, as a fallback
for contacts with too few unclicked links on the sites they have visited.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from mailtide.functions.text import link_host
from mailtide.operators.joins import skew_join
from mailtide.operators.running import rank_by_count
from mailtide.operators.shapes import explode_range
from mailtide.plans.models.fitting import DEFAULT_CUTOFF, filter_events_before
from mailtide.plans.reports.clicks import link_clicks
from mailtide.sources.dataset import Dataset
from mailtide.storage.scratch import materialize

# Sentinel site for the global link ranking. No host contains a slash, so it cannot collide.
_ALL_SITES = "/"

_LARGE_SITE_CLICKERS = 10_000


def _rank_links_by_site(site_clicks_df: DataFrame) -> DataFrame:
    """Rank each site's links by clicker count, returning a zero-based `place` and `share` of site clickers."""
    link_counts_df = materialize(
        site_clicks_df.groupBy("site", "link").agg(count("*").alias("clickers"))
    )
    site_totals_df = link_counts_df.groupBy("site").agg(
        F.sum("clickers").alias("site_clickers")
    )
    is_large = col("site_clickers") > _LARGE_SITE_CLICKERS
    ranked_df = rank_by_count(
        skew_join(link_counts_df, site_totals_df, "site"),
        ["site"],
        "clickers",
        "link",
        is_large,
    )
    return ranked_df.select(
        "site", "place", "link", (col("clickers") / col("site_clickers")).alias("share")
    )


def recommend_links(
    events: DataFrame, cutoff: date = DEFAULT_CUTOFF, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` highest-scoring unclicked links per clicker, using only clicks before `cutoff`.

    If a contact clicked n links on a site, their best unclicked links are among its top n + `top_k`.
    Limiting candidates to those gives exact results with work linear in the number of clicks.
    """
    clicked_links_df = materialize(
        link_clicks(filter_events_before(events, cutoff))
        .select("contact_id", "link")
        .distinct()
    )
    host = coalesce(link_host(col("link")), lit(""))
    site_clicks_df = clicked_links_df.withColumn(
        "site", explode(array(host, lit(_ALL_SITES)))
    )
    site_affinity_df = site_clicks_df.groupBy("contact_id", "site").agg(
        count("*").alias("clicked")
    )
    candidate_ranks_df = explode_range(
        site_affinity_df, col("clicked") + top_k, "place"
    )

    weight = when(col("site") == _ALL_SITES, 1).otherwise(col("clicked"))
    score_window = Window.partitionBy("contact_id").orderBy(desc("score"), "link")
    return (
        skew_join(
            candidate_ranks_df, _rank_links_by_site(site_clicks_df), ["site", "place"]
        )
        .groupBy("contact_id", "link")
        .agg(F.max(weight * col("share")).alias("score"))
        .join(clicked_links_df, ["contact_id", "link"], "left_anti")
        .select(
            "contact_id",
            row_number().over(score_window).alias("link_rank"),
            "link",
            "score",
        )
        .filter(col("link_rank") <= top_k)
    )


def run_recommend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five links per contact based on the click history of all contacts."""
    return recommend_links(Dataset(spark, data_dir).events)
