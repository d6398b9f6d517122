"""Tests that trained models beat their baselines on held-out data and do not leak future data."""

from datetime import date
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from mailtide.definitions import build_definition_sql
from mailtide.plans.models import lapse, subjects
from mailtide.plans.models.fitting import DEFAULT_CUTOFF, filter_events_before
from mailtide.plans.models.lapse import predict_lapse
from mailtide.plans.models.late_opens import forecast_final_opens
from mailtide.plans.models.links import recommend_links
from mailtide.plans.models.opens import predict_opens
from mailtide.plans.models.readers import RATE_COLUMNS, cluster_readers
from mailtide.plans.models.subjects import (
    NO_TOPIC,
    assign_topics,
    discover_subject_topics,
    predict_subject_rate,
)
from mailtide.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    campaign,
    event,
    create_df,
    query,
    query_rows,
    collect_rows,
)

SENDS_SUBQUERY = f"({build_definition_sql('sends')})"


@pytest.fixture(
    scope="module", params=["sf0.1", pytest.param("sf0.01", marks=pytest.mark.sweep)]
)
def sample(request, spark, data_root):
    return Dataset(spark, data_root / request.param)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def beside(result_df, dataset, sql):
    """Join `result_df` to the result of `sql` on their shared columns, asserting a one-to-one match."""
    actual_pdf = result_df.toArrow().to_pandas()
    expected_pdf = query(dataset.folder, sql).to_pandas()
    joined_pdf = actual_pdf.merge(expected_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf) > 0
    return joined_pdf


def weighted_mean_squared_error(predicted, actual, weights=None):
    return np.average((predicted - actual) ** 2, weights=weights)


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_open_predictions_beat_per_contact_rate_baseline(sample):
    pdf = beside(
        predict_opens(sample.events),
        sample,
        f"""SELECT contact_id, campaign_id, CAST(opened AS INT) AS opened,
                   (count(*) FILTER (greatest(sent_at, first_open) < '2023-01-01' AND opened) OVER own + 1)
                   / (count(*) FILTER (sent_at < '2023-01-01') OVER own + 2) AS baseline
            FROM {SENDS_SUBQUERY} LEFT JOIN ({build_definition_sql("first_opens")}) USING (contact_id, campaign_id)
            WINDOW own AS (PARTITION BY contact_id) QUALIFY sent_at >= '2023-01-01'""",
    )
    assert pdf.probability.between(0, 1).all()
    assert weighted_mean_squared_error(
        pdf.probability, pdf.opened
    ) < weighted_mean_squared_error(pdf.baseline, pdf.opened)


def test_open_predictions_ignore_future_events(awkward):
    full_predictions = {
        row[:2]: row[3] for row in collect_rows(predict_opens(awkward.events))
    }
    deliveries = filter_events_before(awkward.events, date(2023, 1, 16)).where(
        "event_type = 'delivered'"
    )
    truncated_events = filter_events_before(awkward.events, date(2023, 1, 15)).union(
        deliveries
    )
    truncated_predictions = {
        row[:2]: row[3] for row in collect_rows(predict_opens(truncated_events))
    }
    assert len(set(truncated_predictions.values())) > 5
    assert truncated_predictions == pytest.approx(
        {send: full_predictions[send] for send in truncated_predictions}, abs=1e-9
    )


def test_lapse_predictions_beat_constant_and_are_no_worse_than_recency_baseline(sample):
    pdf = beside(
        predict_lapse(sample.events),
        sample,
        """SELECT contact_id, CAST(max(event_time) < '2023-01-01' AS INT) AS lapsed,
                  -epoch(max(event_time) FILTER (event_time < '2023-01-01')) AS silence
           FROM mail_events WHERE event_type = 'opened' AND event_time >= '2022-10-03' AND event_time < '2023-03-02'
           GROUP BY contact_id HAVING silence IS NOT NULL""",
    )
    assert weighted_mean_squared_error(pdf.probability, pdf.lapsed) < pdf.lapsed.var(
        ddof=0
    )
    assert area_under_roc(pdf.probability, pdf.lapsed) >= area_under_roc(
        pdf.silence, pdf.lapsed
    )


def test_lapse_predictions_ignore_events_on_or_after_cutoff(awkward):
    expected_df = predict_lapse(filter_events_before(awkward.events, DEFAULT_CUTOFF))
    assert_rows_equal(
        predict_lapse(awkward.events).drop("lapsed"),
        collect_rows(expected_df.drop("lapsed")),
    )


def test_lapse_model_trains_on_requested_as_of_dates(spark):
    events = create_df(spark, "mail_events", [event("opened", 1, 5, "2022-09-01")])
    with patch.object(lapse, "fit_logistic", wraps=lapse.fit_logistic) as fit_spy:
        predict_lapse(events, training_days=6, days_between=7)
    as_of_dates = sorted(
        as_of for (as_of,) in collect_rows(fit_spy.call_args.args[0].select("as_of"))
    )
    assert as_of_dates == [
        date(2022, 9, 28),
        *(date(2022, 10, day) for day in (5, 12, 19, 26)),
        date(2022, 11, 2),
    ]


def test_subject_feature_dimension_scales_with_vocabulary_size(spark):
    words = list(map("".join, product("abcdefghijkl", repeat=4)))
    subject_lines = [" ".join(words[offset::200]) for offset in range(200)]
    campaigns = create_df(
        spark,
        "campaigns",
        [campaign(n, "2022-06-01", text) for n, text in enumerate(subject_lines)],
    )
    events = create_df(
        spark,
        "mail_events",
        [event("delivered", 1, campaign_id) for campaign_id in range(200)],
    )
    with patch.object(
        subjects, "HashingTF", wraps=subjects.HashingTF
    ) as hashing_tf_spy:
        predict_subject_rate(events, campaigns)
    assert hashing_tf_spy.call_args.kwargs["numFeatures"] >= 3 * len(words)


def test_subject_predictions_beat_mean_rate_baseline(sample):
    pdf = beside(
        predict_subject_rate(sample.events, sample.campaigns),
        sample,
        f"""SELECT campaign_id, subject, count(*) AS sends, count(*) FILTER (opened) / count(*) AS open_rate,
                   avg(open_rate) FILTER (min(sent_at) < '2023-01-01') OVER () AS baseline
            FROM {SENDS_SUBQUERY} JOIN (SELECT campaign_id, min(subject) AS subject FROM campaigns GROUP BY ALL)
                USING (campaign_id)
            GROUP BY campaign_id, subject QUALIFY min(sent_at) >= '2023-01-01'""",
    )
    errors = [
        weighted_mean_squared_error(predicted, pdf.open_rate, pdf.sends)
        for predicted in (pdf.predicted_rate, pdf.baseline)
    ]
    assert errors[0] < errors[1]
    assert pdf.predicted_rate.between(0, 1).all()
    assert pdf.groupby("subject").predicted_rate.nunique().max() == 1


def test_late_open_forecast_is_within_three_sigma_of_actual_count(sample):
    forecast_pdf = (
        forecast_final_opens(filter_events_before(sample.events, DEFAULT_CUTOFF))
        .toArrow()
        .to_pandas()
    )
    final_opens_pdf = query(
        sample.folder,
        f"""SELECT campaign_id, count(*) FILTER (delay < 28 * 86400) AS final
            FROM {SENDS_SUBQUERY} WHERE sent_at < '2023-01-01' GROUP BY ALL""",
    ).to_pandas()
    actual_late_opens = (
        forecast_pdf.merge(final_opens_pdf).final.sum()
        - forecast_pdf.opened_sends.sum()
    )
    # Late opens are rare and independent, so their count has the standard deviation of a Poisson variable.
    assert abs(forecast_pdf.opens_to_come.sum() - actual_late_opens) < 3 * np.sqrt(
        actual_late_opens
    )


def test_models_return_default_predictions_without_history(spark):
    events = create_df(
        spark,
        "mail_events",
        [event("delivered", 1, 5, "2023-01-01"), event("opened", 2, 5, "2022-12-31")],
    )
    campaigns = create_df(spark, "campaigns", [campaign(5, "2023-01-01", "")])
    assert_rows_equal(predict_opens(events), [(1, 5, 0, 0.5)])
    assert_rows_equal(predict_lapse(events), [(2, 1, 0.5)])
    assert_rows_equal(predict_subject_rate(events, campaigns), [(5, 1, 0.0, 0.5)])


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_reader_clusters_are_compact_and_converged(sample, awkward, source):
    dataset = sample if source == "sample" else awkward
    pdf = beside(
        cluster_readers(dataset.events),
        dataset,
        f"""SELECT contact_id, count(*) FILTER (opened) / count(*) AS open_rate,
                   count(*) FILTER (clicked) / count(*) AS click_rate,
                   count(*) FILTER (opened_at <= sent_at + INTERVAL 1 HOUR) / count(*) AS quick_rate
            FROM {SENDS_SUBQUERY} GROUP BY contact_id HAVING count(*) >= 5""",
    )
    points = pdf[list(RATE_COLUMNS)].to_numpy()
    centroids = pdf.groupby("cluster_id")[list(RATE_COLUMNS)].mean()
    assigned_sq_distances = (
        (points - centroids.loc[pdf.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_distances = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(centroids.index) <= set(range(5))
    assert np.mean(assigned_sq_distances <= nearest_sq_distances) >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_identical_readers_share_one_cluster(spark):
    events = create_df(
        spark,
        "mail_events",
        [
            event("delivered", contact_id, campaign_id)
            for contact_id in (1, 2)
            for campaign_id in range(5)
        ],
    )
    assert_rows_equal(
        cluster_readers(events), [(1, 0.0, 0.0, 0.0, 0), (2, 0.0, 0.0, 0.0, 0)]
    )


CLICKED_PAIRS_SQL = """SELECT contact_id, link, min(event_time) < '2023-01-01' AS known
                   FROM mail_events WHERE event_type = 'clicked' AND link <> '' GROUP BY ALL"""


def test_recommendations_beat_popularity_baseline(sample):
    pairs_pdf = query(sample.folder, CLICKED_PAIRS_SQL).to_pandas()
    train_pairs = {
        (pair.contact_id, pair.link) for pair in pairs_pdf.itertuples() if pair.known
    }
    holdout_pairs = {
        (pair.contact_id, pair.link)
        for pair in pairs_pdf.itertuples()
        if not pair.known
    }
    popular_links = (
        pairs_pdf[pairs_pdf.known]
        .groupby("link")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:200]
    )
    baseline_hits = 0
    for contact_id in {contact_id for contact_id, _ in train_pairs}:
        baseline_pairs = [
            (contact_id, link)
            for link in popular_links
            if (contact_id, link) not in train_pairs
        ][:5]
        baseline_hits += len(holdout_pairs.intersection(baseline_pairs))
    recommended_pairs = {
        (contact_id, link)
        for contact_id, _, link, _ in collect_rows(recommend_links(sample.events))
    }
    assert len(recommended_pairs & holdout_pairs) > baseline_hits


def test_recommendations_are_top_scoring_unclicked_links(awkward):
    score_rows = query_rows(
        awkward.folder,
        f"""WITH known AS (
                SELECT *, lower(regexp_extract(link, '(?i)^https?://([^/?#]*)', 1)) AS site
                FROM ({CLICKED_PAIRS_SQL}) WHERE known
            ), links AS (
                SELECT link, site, count(*) / sum(count(*)) OVER (PARTITION BY site) AS of_site,
                       count(*) / sum(count(*)) OVER () AS of_all
                FROM known GROUP BY link, site
            )
            SELECT contact_id, links.link, greatest(count(*) FILTER (known.site = links.site) * of_site, of_all)
            FROM known, links GROUP BY contact_id, links.link, of_site, of_all
            HAVING NOT bool_or(known.link = links.link)""",
    )
    scores = {row[:2]: row[2] for row in score_rows}
    recommendations = sorted(collect_rows(recommend_links(awkward.events)))
    assert (
        len({(row[0], row[2]) for row in recommendations}) == len(recommendations) > 0
    )
    assert all(
        score == pytest.approx(scores[contact_id, link])
        for contact_id, _, link, score in recommendations
    )
    for contact_id in {contact_id for contact_id, _ in scores}:
        top_scores = sorted(
            (
                score
                for (scored_id, _), score in scores.items()
                if scored_id == contact_id
            ),
            reverse=True,
        )[:5]
        assert [
            row[3] for row in recommendations if row[0] == contact_id
        ] == pytest.approx(top_scores)


def test_topics_match_themes_in_campaign_names(sample):
    pdf = beside(
        assign_topics(sample.campaigns).drop("words"),
        sample,
        "SELECT campaign_id, split_part(min(name), ' ', 2) AS theme FROM campaigns GROUP BY ALL",
    )
    purity = pdf.groupby(["topic_id", "theme"]).size().groupby(
        "topic_id"
    ).max().sum() / len(pdf)
    assert purity > 0.8


def test_topic_report_covers_all_campaigns_and_sends(awkward):
    report_pdf = (
        discover_subject_topics(awkward.events, awkward.campaigns).toArrow().to_pandas()
    )
    expected_totals = query_rows(
        awkward.folder,
        f"""SELECT count(DISTINCT campaign_id), count(contact_id), count(*) FILTER (opened)
            FROM (SELECT DISTINCT campaign_id FROM campaigns) LEFT JOIN {SENDS_SUBQUERY} USING (campaign_id)""",
    )
    assert [
        tuple(report_pdf[["campaign_count", "sends", "opened_sends"]].sum())
    ] == expected_totals
    assert list(report_pdf[report_pdf.top_words.isna()].topic_id) == [NO_TOPIC]
