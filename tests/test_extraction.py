"""Test request planning, fetching and landing with a fake HTTPS connection and no network access."""

import json
import os
import re
from datetime import date
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import lit

from mailtide.definitions import build_definition_sql
from mailtide.operators.shapes import literal_table
from mailtide.plans.audits.payloads import profile_payload_fields
from mailtide.plans.extraction.archiving import ingest_stats_files, write_json_lines
from mailtide.plans.extraction.fetching import ServiceExtract, run_live_service_extract
from mailtide.plans.extraction.planning import plan_page_requests
from mailtide.plans.loading.exports import export_events
from mailtide.sources.client import (
    FetchPolicy,
    HttpsTransport,
    Response,
    parse_json_object,
    fetch_with_retries,
)
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import CONTACTS, Listing, scan_campaigns, scan_contacts
from mailtide.sources.periods import (
    DEFAULT_PERIODS,
    Period,
    split_into_periods,
    collect_periods,
)
from mailtide.sources.service import LiveService, RecordedService
from mailtide.sources.statistics import normalize_events
from tests import awkward_data
from tests.awkward_data import IP_ADDRESS, MAIL_ADDRESS
from tests.support import (
    FETCHED_AT,
    assert_rows_equal,
    event,
    create_df,
    make_campaign_item,
    page,
    get_physical_plan,
    query_rows,
    collect_rows,
    stats,
    read_parquet_as_text,
    write_tables,
)

# Fake API key and service URL for these tests.
API_KEY = "made-up-key-123"
SERVICE_URL = "https://mail-service.example/v3/"

DELIVERY_EVENT = {"campaignId": 5, "eventTime": "2022-06-01"}


def make_single_contact_dataset(spark, data_dir, *responses):
    listing_body = {"count": 1, "contacts": [{"id": 7}]}
    pages = [page(1, 1, 0, 1, listing_body), page(2, 1, 0, 1000, listing_body)]
    return Dataset(
        spark, write_tables(data_dir, contact_pages=pages, stats_responses=responses)
    )


@pytest.mark.parametrize(
    ("replies", "outcome", "attempts", "pauses"),
    [
        ([(200, "{}"), (500, "")], "ok", 1, []),
        ([(429, "{}"), (None, None), (200, "{}")], "ok", 3, [2, 6]),
        ([(200, '{"cut'), (404, "{}"), (200, "{}")], "refused", 2, [2]),
        ([(500, ""), (302, ""), (200, "[]"), (200, "{}")], "gave_up", 3, [2, 6]),
        ([], "gave_up", 0, []),
    ],
)
def test_requests_are_retried_with_exponential_backoff(
    replies, outcome, attempts, pauses
):
    responses = [Response(n, FETCHED_AT, *reply) for n, reply in enumerate(replies)]
    sleep_calls = []
    policy = FetchPolicy(first_pause_seconds=2, pause_growth=3)
    assert fetch_with_retries(iter(responses), policy, sleep_calls.append) == (
        outcome,
        responses[:attempts],
    )
    assert sleep_calls == pauses


def test_transport_requires_https_and_omits_api_key_from_errors(monkeypatch):
    with pytest.raises(ValueError, match="https"):
        HttpsTransport("http://mail-service.example")
    monkeypatch.setenv("MAILTIDE_API_KEY", f"{API_KEY}\nbroken")
    with HttpsTransport(SERVICE_URL)(0) as send, pytest.raises(
        RuntimeError
    ) as exc_info:
        next(send({"endpoint": "contacts"}))
    assert API_KEY not in str(exc_info.value)


def make_fake_connection_class():
    """Return a connection class serving 1,001 contacts and one campaign. Each path's first request times out."""
    api_key = API_KEY
    ip_address = IP_ADDRESS
    email_address = MAIL_ADDRESS
    campaign_item = make_campaign_item(5)

    class FakeConnection:
        def __init__(self, host, timeout):
            os.environ["TEST_KEY_1"] = api_key
            self.seen = set()

        def request(self, method, path, headers):
            self.path, self.allowed = path, headers["api-key"] == api_key

        def getresponse(self):
            if self.path not in self.seen:
                self.seen.add(self.path)
                raise TimeoutError
            return SimpleNamespace(
                status=200 if self.allowed else 401, read=json.dumps(self.body()).encode
            )

        def body(self):
            url = urlsplit(self.path)
            query_params = {
                name: value for name, (value,) in parse_qs(url.query).items()
            }
            if url.path == "/v3/emailCampaigns":
                return {"count": 1, "campaigns": [campaign_item]}
            if url.path == "/v3/contacts":
                contact_ids = range(1_001)[int(query_params["offset"]) :][
                    : int(query_params["limit"])
                ]
                return {
                    "count": 1_001,
                    "contacts": [
                        {"id": contact_id, "email": email_address}
                        for contact_id in contact_ids
                    ],
                }
            return {
                "opened": [
                    {
                        "campaignId": 5,
                        "eventTime": query_params["startDate"],
                        "ip": ip_address,
                    }
                ]
            }

        def close(self):
            pass

    return FakeConnection


def test_live_extract_writes_scrubbed_logs_and_reruns_incrementally(spark, tmp_path):
    transport = HttpsTransport(
        SERVICE_URL, "TEST_KEY_{account_id}", connect=make_fake_connection_class()
    )
    service = LiveService(
        transport, FetchPolicy(max_in_flight=3, first_pause_seconds=0)
    )
    landing = Dataset(spark, tmp_path)
    extract = ServiceExtract(service, landing, requests_per_wave=600)
    accounts_df = literal_table(spark, [(1,)], "account_id long")

    extract.run(accounts_df, DEFAULT_PERIODS[:1])
    assert_rows_equal(
        extract.run(accounts_df, DEFAULT_PERIODS[:2]),
        [
            ("contact_pages", 3, 3, 6),
            ("campaign_pages", 2, 2, 4),
            ("stats_responses", 2_002, 2_002, 4_004),
        ],
    )
    assert landing.stats_responses.select("response_id").distinct().count() == 4_004
    assert landing.periods() == list(DEFAULT_PERIODS[:2])
    assert scan_contacts(landing.contact_pages).count() == 1_001
    assert scan_campaigns(landing.campaign_pages).count() == 1
    expected = [
        event("opened", contact_id, 5, day)
        for contact_id in range(1_001)
        for day in ("2022-01-01", "2022-04-01")
    ]
    assert_rows_equal(normalize_events(landing.stats_responses), expected)
    assert not any(
        secret in read_parquet_as_text(tmp_path)
        for secret in (API_KEY, IP_ADDRESS, MAIL_ADDRESS)
    )


def test_recorded_service_replays_responses_within_concurrency_limit(spark, tmp_path):
    log_rows = [
        stats(1, 1, None, 429),
        stats(1, 1, None, 429),
        stats(2, 1, {}),
        stats(3, 1, {}),
        stats(4, 2, None, 500),
    ]
    service = RecordedService(
        Dataset(spark, write_tables(tmp_path, stats_responses=log_rows)),
        FetchPolicy(2, 3, 0),
    )
    requests_df = create_df(
        spark,
        "stats_responses",
        [stats(0, contact_id, None) for contact_id in (1, 2, 3)],
    )
    requests_df = requests_df.select(
        "contact_id", *Period._fields, lit("path").alias("endpoint")
    )
    outcomes_df = service.fetch(requests_df, "stats_responses")
    assert outcomes_df.rdd.getNumPartitions() == 2
    assert_rows_equal(
        outcomes_df.select("contact_id", "outcome", "responses.response_id"),
        [(1, "ok", [1, 2]), (2, "gave_up", [4]), (3, "gave_up", [])],
    )


def test_replay_does_not_shuffle_unrequested_bodies_and_prunes_partitions_per_batch(
    spark, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    requests_df = dataset.stats_responses.select(
        "contact_id", *Period._fields, lit("path").alias("endpoint")
    ).distinct()
    plan = get_physical_plan(
        RecordedService(dataset).fetch(
            requests_df, "stats_responses", with_bodies=False
        )
    )
    exchange_inputs = re.findall(r"Exchange\nInput.*", plan)
    assert (
        exchange_inputs
        and not any("body" in columns for columns in exchange_inputs)
        and "struct(body" not in plan
    )

    batch_plan = get_physical_plan(
        next(
            RecordedService(dataset).fetch_in_waves(
                requests_df, "stats_responses", requests_per_wave=3
            )
        )
    )
    assert (
        re.search(r"PartitionFilters: .*wave#\d+L? = 0", batch_plan)
        and "stats_responses" not in batch_plan
    )


def test_replay_writes_recorded_bodies_without_passing_them_to_fetch_tasks(
    spark, tmp_path
):
    sent_schemas = []

    class SpyService(RecordedService):
        def _send(self, prepared, log_table):
            sent_schemas.append(prepared.schema.simpleString())
            return super()._send(prepared, log_table)

    listing_body = {
        "count": 3,
        "contacts": [{"id": contact_id} for contact_id in (1, 2, 3)],
    }
    period = DEFAULT_PERIODS[0]
    pages = [page(1, 1, 0, 1, listing_body), page(2, 1, 0, 1000, listing_body)]
    responses = [
        (1, 1, '{"cut', 200),
        (2, 1, {"delivered": [DELIVERY_EVENT]}, 200),
        (4, 2, {"code": 1}, 404),
        (5, 3, None, 500),
    ]
    expected = [stats(*response, period=period) for response in responses]
    log_rows = [*expected, *expected, stats(3, 1, {}, period=period)]
    recording = Dataset(
        spark,
        write_tables(
            tmp_path, contact_pages=pages, campaign_pages=[], stats_responses=log_rows
        ),
    )
    landing = Dataset.scratch(spark)
    extract = ServiceExtract(
        SpyService(recording), landing, keep_raw_bodies=True, requests_per_wave=2
    )
    extract.run(literal_table(spark, [(1,)], "account_id long"), [period])
    assert_rows_equal(landing.contact_pages, pages)
    assert_rows_equal(landing.stats_responses, expected)
    assert sent_schemas and not any("body" in schema for schema in sent_schemas)


def test_replayed_extract_matches_sequential_reference_implementation(
    spark, awkward_dir
):
    tables = awkward_data.tables()
    counts_by_table = {}

    def replay_request(log_table, *request_key):
        counts = counts_by_table.setdefault(
            log_table, {"requests": 0, "answered": 0, "responses": 0}
        )
        recorded_responses = sorted(
            {row for row in tables[log_table] if row[1:4] == request_key}
        )
        counts["requests"] += bool(recorded_responses)
        for *_, status, body in recorded_responses[:3]:
            counts["responses"] += 1
            if status == 200 and parse_json_object(body) is not None:
                counts["answered"] += 1
                return json.loads(body)
            if status in (403, 404):
                break
        return {}

    def paginate(log_table, items_key, page_size):
        for account_id in {
            row[1] for row in tables["contact_pages"] + tables["campaign_pages"]
        }:
            for offset in range(
                0,
                replay_request(log_table, account_id, 0, 1).get("count") or 0,
                page_size,
            ):
                yield from replay_request(log_table, account_id, offset, page_size).get(
                    items_key
                ) or []

    assert list(paginate("campaign_pages", "campaigns", 100))
    for contact_id in {
        item.get("id") for item in paginate("contact_pages", "contacts", 1000)
    } - {None}:
        for period in DEFAULT_PERIODS:
            replay_request("stats_responses", contact_id, *period)
    expected = [
        (log_table, *counts.values()) for log_table, counts in counts_by_table.items()
    ]
    assert_rows_equal(run_live_service_extract(spark, awkward_dir), expected)


def test_scan_contacts_is_independent_of_page_size(spark):
    def generate_pages(page_size):
        for offset in range(0, 20, page_size):
            contacts = [
                {"id": contact_id}
                for contact_id in range(20)[offset : offset + page_size]
            ]
            yield page(
                page_size * 100 + offset,
                1,
                offset,
                page_size,
                {"count": 20, "contacts": contacts},
            )

    log_df = create_df(
        spark,
        "contact_pages",
        [*generate_pages(1), *generate_pages(7), *generate_pages(1000)],
    )
    for page_size in (7, 1000):
        assert_rows_equal(
            scan_contacts(log_df, page_size).select("contact_id"),
            [(contact_id,) for contact_id in range(20)],
        )


@pytest.mark.parametrize("event_type", ["delivered", "opened", "clicked"])
def test_normalize_events_filters_by_event_type(spark, awkward_dir, event_type):
    expected = query_rows(
        awkward_dir,
        f"{build_definition_sql('normalize_events')} WHERE event_type = '{event_type}'",
    )
    assert expected
    assert_rows_equal(
        normalize_events(Dataset(spark, awkward_dir).stats_responses, [event_type]),
        expected,
    )


def test_plans_minimum_pages_to_cover_total_count(spark):
    probes = [
        page(n, total or 0, 0, 1, {"count": total})
        for n, total in enumerate([None, -4, 1, 1000, 1001, 2500])
    ]
    requests_df = plan_page_requests(
        Listing.from_log(create_df(spark, "contact_pages", probes), CONTACTS)
    )
    assert_rows_equal(
        requests_df.groupBy("account_id").count(),
        [(1, 1), (1000, 1), (1001, 2), (2500, 3)],
    )
    assert (
        "contacts",
        2500,
        2000,
        "contacts?limit=1000&offset=2000",
        False,
    ) in collect_rows(requests_df)


def test_splits_date_range_into_contiguous_periods():
    assert split_into_periods(Period(date(2022, 1, 1), date(2022, 4, 1))) == [
        (date(2022, 1, 1), date(2022, 3, 31)),
        (date(2022, 4, 1), date(2022, 4, 1)),
    ]


def test_loads_multiple_years_of_daily_periods(spark, tmp_path):
    daily_periods = split_into_periods(
        Period(date(2020, 1, 1), date(2022, 12, 31)), days=1
    )
    logs = make_single_contact_dataset(
        spark,
        tmp_path,
        stats(1, 7, {"delivered": [DELIVERY_EVENT]}, period=daily_periods[-1]),
    )
    write_tables(tmp_path, extract_periods=daily_periods)
    assert collect_periods(logs.read("extract_periods")) == daily_periods
    result = export_events(logs, daily_periods, Dataset.scratch(spark))
    assert (result.loaded.count, result.unanswered.count) == (1, 1_095)


def test_extreme_unknown_fields_are_profiled_without_dropping_events(spark, tmp_path):
    long_name, depth = "n" * 60_000, 20_000
    extra_fields = [
        f'"number": {"7" * 1_200}',
        f'"{long_name}": null',
        '"deep": ' + "[" * depth + '{"a": 1}' + "]" * depth,
    ]
    extra_fields.append('"deep": [[[[[[{"a": {"b": null}}], [{"a": {"b": null}}]]]]]]')
    log_rows = [
        stats(
            n,
            7,
            f'{{{extra_field}, "delivered": [{json.dumps(DELIVERY_EVENT)}]}}',
            period=DEFAULT_PERIODS[n],
        )
        for n, extra_field in enumerate(extra_fields)
    ]
    logs = make_single_contact_dataset(spark, tmp_path, *log_rows, *log_rows[1:])
    result = export_events(logs, DEFAULT_PERIODS, Dataset.scratch(spark))
    assert_rows_equal(result.loaded.rows, [event("delivered", 7, 5)] * 4)
    known_fields = [
        (path, 4, 0, 4)
        for path in ("delivered", "delivered.campaignId", "delivered.eventTime")
    ]
    unknown_fields = [
        ("number", 1, 0, 1),
        (long_name, 1, 1, 1),
        ("deep", 2, 0, 2),
        ("deep.a", 3, 0, 2),
        ("deep.a.b", 2, 2, 1),
    ]
    assert_rows_equal(
        profile_payload_fields({"log": logs.stats_responses}).drop("source"),
        known_fields + unknown_fields,
    )


def test_archive_and_quarantine_exclude_addresses_and_malformed_bodies(
    spark, awkward_dir, tmp_path
):
    write_json_lines(
        Dataset(spark, awkward_dir).stats_responses, str(tmp_path / "landed")
    )
    ingest_stats_files(spark, str(tmp_path / "landed"), str(tmp_path / "kept"))
    output_text = read_parquet_as_text(tmp_path / "kept")
    assert "eventTime" in output_text and "malformed" in output_text
    assert not any(
        forbidden in output_text for forbidden in (IP_ADDRESS, MAIL_ADDRESS, "<html>")
    )


def test_ingests_large_body_without_truncation(spark, tmp_path):
    log_df = create_df(
        spark,
        "stats_responses",
        [stats(1, 7, {"note": "x" * 21_000_000, "opened": [{}]})],
    )
    write_json_lines(log_df, str(tmp_path / "landed"))
    summary_df = ingest_stats_files(
        spark, str(tmp_path / "landed"), str(tmp_path / "kept")
    )
    assert_rows_equal(summary_df, [(1, 7, date(2022, 1, 1), "good", 0, 1, 0)])
