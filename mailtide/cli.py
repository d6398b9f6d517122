"""Command-line interface. See `python -m mailtide --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailtide.catalog import jobs
from mailtide.functions.text import CITY_TAG
from mailtide.operators.shapes import literal_table, union_all
from mailtide.plans.campaign_facts import REPORT_YEAR, FULL_EXTRACT_RANGE, SendDateRange
from mailtide.plans.extraction.fetching import ServiceExtract
from mailtide.plans.loading import merges
from mailtide.plans.loading.exports import extract_campaigns, extract_events
from mailtide.plans.loading.refresh import full_refresh, load_if_complete, write_reports
from mailtide.session import build_session
from mailtide.sources.client import FetchPolicy, HttpsTransport
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import scan_campaigns
from mailtide.sources.periods import Period, split_into_periods
from mailtide.sources.service import LiveService
from mailtide.sources.statistics import normalize_events
from mailtide.streaming import bursts, engagement, resends, responses

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Streaming jobs by table name. Each takes the source dataset and the output directory to keep up to date.
STREAMING_TABLES = {
    "load_events": lambda data, out: responses.stream_load_events(
        data.stream("stats_responses"), out
    ),
    "upsert_campaigns": lambda data, out: responses.stream_upsert_campaigns(
        data.stream("campaign_pages"), out
    ),
    "extract_progress": lambda data, out: responses.stream_extract_progress(
        data.stream("stats_responses"), out
    ),
    "monthly_opens": lambda data, out: engagement.stream_monthly_opens(
        data.stream("mail_events"), data.campaigns, out
    ),
    "daily_activity": lambda data, out: engagement.stream_daily_activity(
        data.stream("mail_events"), out
    ),
    "contact_state": lambda data, out: engagement.stream_contact_state(
        data.stream("mail_events"), out
    ),
    "resend_candidates": lambda data, out: resends.stream_resend_candidates(
        data.stream("mail_events"), out
    ),
    "click_bursts": lambda data, out: bursts.stream_click_bursts(
        data.stream("mail_events"), out
    ),
}


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    landing = Dataset(spark, options.logs)
    periods = (
        split_into_periods(Period(*options.span)) if options.span else landing.periods()
    )
    policy = FetchPolicy(
        options.max_in_flight, options.max_attempts, options.first_pause
    )
    service = LiveService(HttpsTransport(options.url, options.key_variable), policy)
    accounts_df = literal_table(
        spark,
        [(account_id,) for account_id in set(options.accounts)],
        "account_id bigint",
    )
    return ServiceExtract(service, landing).run(accounts_df, periods)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Dataset(spark, options.logs)
    target = Dataset(spark, options.tables)
    if not options.strict:
        return full_refresh(source, source.periods(), target)
    extracts = (extract_events(source, source.periods()), extract_campaigns(source))
    outcomes_df = union_all(
        load_if_complete(extract.table_name, extract, target) for extract in extracts
    )
    return outcomes_df.withColumn("replaced", outcomes_df["outcome"] == "replaced")


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Dataset(spark, options.logs)
    target = Dataset(spark, options.tables)
    events_df = merges.upsert_events(
        target.stored("mail_events"), normalize_events(source.stats_responses)
    )
    merges.upsert_campaigns(
        target.stored("campaigns"), scan_campaigns(source.campaign_pages)
    )
    return events_df.groupBy("action").count()


def _reload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Dataset(spark, options.logs)
    table = Dataset(spark, options.tables).stored("mail_events")
    return (
        merges.reload_period(table, max(source.periods()), source.stats_responses)
        .groupBy("origin")
        .count()
    )


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = Dataset(spark, options.tables)
    paths = [
        (path,)
        for name in ("mail_events", "campaigns")
        for path in tables.stored(name).superseded()
    ]
    return literal_table(spark, paths, "snapshot_to_delete string")


def _purge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    deleted_df = merges.find_deleted_contacts(
        Dataset(spark, options.logs).stats_responses
    )
    target = Dataset(spark, options.tables)
    stale_snapshots = merges.purge_contacts(
        target.stored("mail_events"), deleted_df, f"{target.folder}/erasure_log"
    )
    return literal_table(
        spark, [(path,) for path in stale_snapshots], "snapshot_to_delete string"
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    spans = [
        options.span or (default.first, default.last)
        for default in (REPORT_YEAR, FULL_EXTRACT_RANGE)
    ]
    date_ranges = [SendDateRange(*span, options.bounds) for span in spans]
    return write_reports(
        Dataset(spark, options.tables), options.out, *date_ranges, options.tag
    )["loyalty_by_segment"]


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = STREAMING_TABLES[options.table](Dataset(spark, options.data), options.out)
    if options.every:
        table.start(processingTime=options.every).awaitTermination()
    return table.catch_up()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    if "csv_dir" in inspect.signature(job).parameters:
        return job(spark, options.data, csv_dir=options.out)
    result_df = job(spark, options.data)
    if not options.out:
        return result_df
    result_df.write.parquet(options.out)
    return spark.read.parquet(options.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mailtide", description="E-mail campaign engagement on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows")
    dir_help = {
        "logs": "folder of response logs",
        "tables": "folder of the stored event and campaign tables",
        "data": "folder of input tables",
        "out": "folder to write to",
    }

    def add_command(
        name: str, action: Command, summary: str, *required_dirs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action, failed_if=None)
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for dir_option in required_dirs:
            subparser.add_argument(
                f"--{dir_option}", required=True, help=dir_help[dir_option]
            )
        return subparser

    extract = add_command(
        "extract", _extract, "fetch from the mailing service into the logs", "logs"
    )
    extract.set_defaults(failed_if="requests > 0 AND answered = 0")
    extract.add_argument(
        "--url", required=True, help="base address of the service's API"
    )
    extract.add_argument(
        "--key-variable", default=HttpsTransport.key_variable, help="holds the API key"
    )
    extract.add_argument(
        "--accounts",
        type=int,
        nargs="+",
        default=[1],
        help="ids of the accounts to list",
    )
    extract.add_argument(
        "--span", type=date.fromisoformat, nargs=2, metavar=("FIRST_DAY", "LAST_DAY")
    )
    extract.add_argument("--max-in-flight", type=int, default=FetchPolicy.max_in_flight)
    extract.add_argument("--max-attempts", type=int, default=FetchPolicy.max_attempts)
    extract.add_argument(
        "--first-pause",
        type=float,
        default=FetchPolicy.first_pause_seconds,
        help="seconds",
    )

    refresh = add_command(
        "refresh", _refresh, "rebuild both tables from the logs", "logs", "tables"
    )
    refresh.set_defaults(failed_if="NOT replaced")
    refresh.add_argument(
        "--strict", action="store_true", help="keep a table whose extract is incomplete"
    )
    add_command(
        "merge",
        _merge,
        "merge the logs into both tables, keeping history",
        "logs",
        "tables",
    )
    add_command(
        "reload",
        _reload,
        "reload only the newest period of the events",
        "logs",
        "tables",
    )
    add_command(
        "superseded",
        _list_superseded,
        "list the old snapshots that are safe to delete",
        "tables",
    )
    purge = add_command(
        "purge",
        _purge,
        "erase the events of contacts the service no longer knows",
        "logs",
        "tables",
    )
    purge.set_defaults(failed_if="snapshot_to_delete IS NOT NULL")

    report = add_command(
        "report", _report, "write the four standard reports", "tables", "out"
    )
    report.add_argument(
        "--span", type=date.fromisoformat, nargs=2, metavar=("FIRST_DAY", "LAST_DAY")
    )
    report.add_argument(
        "--bounds",
        choices=["text", "calendar"],
        default="text",
        help="how send times meet the span",
    )
    report.add_argument(
        "--tag", default=CITY_TAG, help="marks the subjects of the city segment"
    )

    stream = add_command(
        "stream", _stream, "keep a table current from arriving files", "data", "out"
    )
    stream.add_argument("table", choices=sorted(STREAMING_TABLES))
    stream.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )

    run = add_command("run", _run, "run one job with its defaults", "data")
    run.add_argument("job", choices=sorted(jobs()), metavar="job")
    run.add_argument(
        "--out",
        help="new folder for the whole result: Parquet, or CSV for a job that exports CSV",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print the first rows of its result.

    The exit status is 1 if an extract received no responses for one of its logs, a refresh did not
    replace a table, or a purge left older snapshots that may still contain erased rows.
    """
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "extract"
        and len(set(options.accounts)) > 1
        and "{account_id}" not in options.key_variable
    ):
        parser.error(
            "one key lists one account: for several, put {account_id} in --key-variable"
        )
    if options.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:28} {inspect.getdoc(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mailtide").setLevel(logging.INFO)
    result_df = options.action(build_session(), options)
    result_df.show(options.show, truncate=False)
    return (
        1
        if options.failed_if and not result_df.filter(options.failed_if).isEmpty()
        else 0
    )
