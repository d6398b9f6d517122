"""Compare approximate and randomized jobs with exact results from DuckDB."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from mailtide.definitions import build_definition_sql
from mailtide.plans.audiences.lookalikes import run_approx_lookalike_readers
from mailtide.plans.audiences.targeting import assign_holdout
from mailtide.plans.reports import estimates
from mailtide.sources.dataset import Dataset
from tests.support import assert_rows_equal, query_rows, collect_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_reach_is_within_five_percent(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        f"""SELECT segment, event_type, kind, CAST(date_trunc(kind, month) AS DATE), count(DISTINCT contact_id)
            FROM mail_events JOIN (
                SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM ({build_definition_sql("described_campaigns")})
            ) USING (campaign_id)
            WHERE month IS NOT NULL GROUP BY ALL""",
    )
    approx_reach = {
        row[:4]: row[4]
        for row in collect_rows(estimates.run_approx_reach(spark, data_dir))
    }
    assert approx_reach == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, rel=0.05, abs=2
    )


def test_delay_percentile_rank_error_is_within_one_percent(spark, data_dir):
    delays_by_month = dict(
        query_rows(
            data_dir,
            f"""SELECT CAST(date_trunc('month', sent_at) AS DATE), list(delay ORDER BY delay)
                FROM ({build_definition_sql("sends")}) WHERE delay IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = collect_rows(estimates.run_approx_open_delay(spark, data_dir))
    assert Counter(row[0] for row in rows) == dict.fromkeys(delays_by_month, 5)
    for month, percentile, count, delay in rows:
        delays = delays_by_month[month]
        assert count == len(delays) and delay in delays
        assert bisect.bisect_left(delays, delay) * 100 <= (percentile + 1) * count
        assert bisect.bisect_right(delays, delay) * 100 >= (percentile - 1) * count


def assert_heavy_hitters_within_tolerance(approx_rows, exact_counts):
    total_clicks = sum(exact_counts.values())
    approx_counts = {link: estimate for link, estimate, _ in approx_rows}
    assert {total_rows for *_, total_rows in approx_rows} == {total_clicks}
    assert {
        link for link, count in exact_counts.items() if count >= 0.005 * total_clicks
    } <= set(approx_counts)
    assert all(
        exact_counts[link] >= 0.004 * total_clicks
        and abs(approx_counts[link] - exact_counts[link]) <= 0.001 * total_clicks
        for link in approx_counts
    )


def test_heavy_hitter_links_meet_error_bounds(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        "SELECT link, count(*) FROM mail_events WHERE event_type = 'clicked' AND link <> '' GROUP BY ALL",
    )
    assert_heavy_hitters_within_tolerance(
        collect_rows(estimates.run_approx_heavy_links(spark, data_dir)),
        dict(exact_rows),
    )


def test_heavy_hitter_links_meet_error_bounds_when_sketch_overflows(spark):
    bucket = col("id") % 1_000
    link = (
        when(bucket < 5, "barely")
        .when(bucket < 8, "too rare")
        .when(bucket < 300, "hot")
        .otherwise(F.hex("id"))
    )
    clicks_df = spark.range(400_000, numPartitions=4).select(
        link.alias("link"), lit("clicked").alias("event_type")
    )
    assert_heavy_hitters_within_tolerance(
        collect_rows(estimates.approx_heavy_links(clicks_df)),
        dict(collect_rows(clicks_df.groupBy("link").count())),
    )


def test_lookalike_pairs_have_exact_similarity_and_high_recall(spark, data_dir):
    exact_pairs = query_rows(
        data_dir,
        """WITH sets AS (
               SELECT *, count(*) OVER (PARTITION BY contact_id) AS size
               FROM (SELECT DISTINCT contact_id, campaign_id FROM mail_events WHERE event_type = 'opened')
               QUALIFY size >= 10
           )
           SELECT a.contact_id, b.contact_id, count(*) AS shared, shared / (a.size + b.size - shared) AS alike
           FROM sets a JOIN sets b ON a.campaign_id = b.campaign_id AND a.contact_id < b.contact_id
           GROUP BY a.contact_id, b.contact_id, a.size, b.size HAVING alike >= 0.7""",
    )
    approx_pairs = collect_rows(run_approx_lookalike_readers(spark, data_dir))
    assert exact_pairs and set(approx_pairs) <= set(exact_pairs)
    assert (
        len(approx_pairs)
        == len(set(approx_pairs))
        >= len(exact_pairs) - math.ceil(len(exact_pairs) / 10)
    )


def test_holdout_is_ten_percent_of_each_stratum_regardless_of_row_order(
    spark, data_dir
):
    events_df = Dataset(spark, data_dir).events
    assignments = collect_rows(assign_holdout(events_df))
    expected_strata = query_rows(
        data_dir,
        """SELECT contact_id, CASE WHEN opened = 0 THEN 'none' WHEN opened < 5 THEN 'light' ELSE 'heavy' END
           FROM (SELECT contact_id, count(DISTINCT campaign_id) FILTER (event_type = 'opened') AS opened
                 FROM mail_events GROUP BY ALL HAVING bool_or(event_type = 'delivered'))""",
    )
    assert_rows_equal([row[:2] for row in assignments], expected_strata)
    holdout_counts = Counter(
        stratum for _, stratum, is_holdout in assignments if is_holdout
    )
    assert all(
        abs(holdout_counts[stratum] - size / 10) <= 0.5
        for stratum, size in Counter(row[1] for row in assignments).items()
    )
    assert_rows_equal(
        assign_holdout(events_df.union(events_df).repartition(5)), assignments
    )


def test_holdout_is_uniform_over_ids_and_depends_on_seed(spark, data_root):
    events_df = Dataset(spark, data_root / "sf0.1").events
    first_mask, second_mask = (
        [
            is_holdout
            for *_, is_holdout in sorted(
                collect_rows(assign_holdout(events_df, seed=seed))
            )
        ]
        for seed in (0, 1)
    )
    quartile_size = len(first_mask) // 4
    assert [
        sum(first_mask[n * quartile_size :][:quartile_size]) / quartile_size
        for n in range(4)
    ] == pytest.approx([0.1] * 4, abs=0.015)
    assert sum(map(min, first_mask, second_mask)) / len(first_mask) == pytest.approx(
        0.01, abs=0.004
    )
