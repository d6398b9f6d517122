"""Access to a directory of tables, read with their declared schemas."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from mailtide.schemas import TABLE_SCHEMAS
from mailtide.settings import BATCH_BYTES
from mailtide.sources.periods import DEFAULT_PERIODS, Period, collect_periods
from mailtide.storage import files
from mailtide.storage.scratch import create_workspace
from mailtide.storage.tables import StoredTable

RESPONSE_LOGS = ("contact_pages", "campaign_pages", "stats_responses")

# Nearly every report reads a single event type, so partition pruning skips the other types' files.
_PARTITION_COLUMNS = {"mail_events": ("event_type",)}

# Partition by month so that merges and reloads read and write only the affected months.
_TIME_PARTITION_COLUMNS = {"mail_events": "event_time"}


class Dataset:
    """The tables under `folder`.

    A table is either published to `<name>/` by a load job, or stored as plain Parquet in a file or
    directory called `<name>.parquet`. If both exist, the published table takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._stored: dict[str, StoredTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty dataset in scratch space."""
        return cls(spark, create_workspace(spark, "tables"))

    @property
    def events(self) -> DataFrame:
        return self.read("mail_events")

    @property
    def campaigns(self) -> DataFrame:
        return self.read("campaigns")

    @property
    def contact_pages(self) -> DataFrame:
        return self.read("contact_pages")

    @property
    def campaign_pages(self) -> DataFrame:
        return self.read("campaign_pages")

    @property
    def stats_responses(self) -> DataFrame:
        return self.read("stats_responses")

    def periods(self) -> list[Period]:
        """Return the periods in `extract_periods`, or the defaults if that table does not exist."""
        if not self.has("extract_periods"):
            return list(DEFAULT_PERIODS)
        return collect_periods(self.read("extract_periods"))

    def read(self, name: str) -> DataFrame:
        """Read the table `name`, raising FileNotFoundError if it does not exist."""
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {name} in {self.folder}")
        return self.stored(name).read()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the table `name`, or return an empty DataFrame if it does not exist yet."""
        return self.stored(name).read()

    def has(self, name: str) -> bool:
        """Return whether the table `name` exists in this dataset."""
        return bool(self.stored(name).snapshots())

    def stream(self, name: str) -> DataFrame:
        """Return the same rows as `read` as a stream. For plain Parquet, new files are picked up as they arrive."""
        if not self.has(name):
            raise FileNotFoundError(
                f"There is no table {name} to stream in {self.folder}"
            )
        return self.stored(name).stream(maxBytesPerTrigger=BATCH_BYTES.get(self.spark))

    def stored(self, name: str) -> StoredTable:
        """Return the `StoredTable` for `name`, whether or not it has been published yet."""
        if name not in self._stored:
            path = f"{self.folder}/{name}"
            partition_by = _PARTITION_COLUMNS.get(name, ())
            self._stored[name] = StoredTable(
                self.spark,
                path,
                TABLE_SCHEMAS[name],
                partition_by,
                self.plain_path(name),
                _TIME_PARTITION_COLUMNS.get(name),
            )
        return self._stored[name]

    def scratch_copy(self, *names: str) -> Self:
        """Copy the named tables to a new scratch dataset, for testing changes without modifying the originals."""
        scratch_dataset = self.scratch(self.spark)
        for name in names:
            scratch_dataset.stored(name).replace(self.read(name))
        return scratch_dataset

    def plain_path(self, name: str) -> str:
        """Return the plain Parquet path for the table `name`."""
        return f"{self.folder}/{name}.parquet"
