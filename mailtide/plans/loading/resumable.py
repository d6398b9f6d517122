"""Resumable event export that skips completed periods on restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, count_if

from mailtide.operators.shapes import empty_table, literal_table, union_all
from mailtide.plans.campaign_facts import is_event_type
from mailtide.plans.loading.exports import load, split_staged_events, stage_events
from mailtide.schemas import EVENT_TYPES, STAGED_EVENTS
from mailtide.sources.dataset import Dataset
from mailtide.sources.listings import CONTACTS, Listing, get_listed_contacts
from mailtide.sources.periods import Period
from mailtide.sources.statistics import select_valid_events
from mailtide.storage import files
from mailtide.storage.scratch import create_workspace
from mailtide.storage.tables import StoredTable

SIMULATED_STOP_DATE = date(2022, 7, 1)


@dataclass(frozen=True)
class ResumableEventExport:
    """Exports events one period at a time, checkpointing progress in `work_folder`.

    A period is complete once all its rows are staged and a marker file records the period and run
    number. The event table of `target` is replaced only when every period is complete. Use a new
    `work_folder` for each extract.
    """

    source: Dataset
    periods: Sequence[Period]
    target: Dataset
    work_folder: str

    def run(self, stop_before: Callable[[Period], bool] = lambda period: False) -> bool:
        """Export the pending periods and return whether the table has been published.

        `stop_before` is called before each period so that a run can exit early to meet a deadline.
        """
        if self._markers("published"):
            return True
        run_number = len(self._markers("runs")) + 1
        self._mark("runs", str(run_number))

        completed_periods = self.finished_in_run()
        pending_periods = [
            period for period in sorted(self.periods) if period not in completed_periods
        ]
        listing = Listing.from_log(self.source.contact_pages, CONTACTS).materialized()
        contacts = get_listed_contacts(listing)
        for period in pending_periods:
            if stop_before(period):
                return False
            self._staging(period).replace(
                stage_events(contacts, [period], self.source.stats_responses)
            )
            self._mark(
                "finished", f"{period.start_date}_{period.end_date}_{run_number}"
            )

        load(split_staged_events(self._staged(self.periods), listing), self.target)
        self._mark("published", str(run_number))
        return True

    def finished_in_run(self) -> dict[Period, int]:
        """Map each completed period to the number of the run that completed it."""
        markers = (name.split("_") for name in self._markers("finished"))
        return {
            Period(date.fromisoformat(start), date.fromisoformat(end)): int(run)
            for start, end, run in markers
        }

    def progress(self) -> DataFrame:
        """Return each completed period's run number, valid row counts by type and distinct contact count."""
        completed_periods = self.finished_in_run()
        completed_df = literal_table(
            self.source.spark,
            [(*period, run) for period, run in completed_periods.items()],
            "start_date date, end_date date, finished_in_run int",
        )
        count_exprs = [
            count_if(is_event_type(event_type)).alias(f"{event_type}_rows")
            for event_type in EVENT_TYPES
        ]
        counts_df = (
            select_valid_events(self._staged(list(completed_periods)), *Period._fields)
            .groupBy(*Period._fields)
            .agg(*count_exprs, count_distinct("contact_id").alias("contacts"))
        )
        return completed_df.join(counts_df, list(Period._fields), "left").fillna(0)

    def _staging(self, period: Period) -> StoredTable:
        path = f"{self.work_folder}/periods/{period.start_date}_{period.end_date}"
        return StoredTable(self.source.spark, path, STAGED_EVENTS)

    def _staged(self, periods: Sequence[Period]) -> DataFrame:
        staged_dfs = [self._staging(period).read() for period in periods]
        return union_all(staged_dfs or [empty_table(self.source.spark, STAGED_EVENTS)])

    def _markers(self, kind: str) -> list[str]:
        return files.list_entries(self.source.spark, f"{self.work_folder}/{kind}")

    def _mark(self, kind: str, name: str) -> None:
        files.touch(self.source.spark, f"{self.work_folder}/{kind}/{name}")


def run_resume_export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop the event export at mid-year, resume it, and report its progress."""
    source = Dataset(spark, data_dir)
    export = ResumableEventExport(
        source,
        source.periods(),
        Dataset.scratch(spark),
        create_workspace(spark, "export"),
    )
    export.run(stop_before=lambda period: period.start_date >= SIMULATED_STOP_DATE)
    export.run()
    return export.progress()
