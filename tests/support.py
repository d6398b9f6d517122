"""Helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailtide.definitions import build_definition_sql
from mailtide.schemas import TABLE_SCHEMAS
from mailtide.sources.periods import DEFAULT_PERIODS, Period
from mailtide.storage.scratch import create_workspace

FETCHED_AT = datetime(2023, 3, 20, 1, 0)


class Event(NamedTuple):
    contact_id: int
    campaign_id: int
    event_count: int | None
    event_time: datetime
    link: str | None
    event_type: str


def event(
    event_type: str,
    contact_id: int,
    campaign_id: int,
    time: str | datetime = "2022-06-01",
    link: str | None = None,
    count: int | None = None,
) -> Event:
    event_time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return Event(contact_id, campaign_id, count, event_time, link, event_type)


def campaign(
    campaign_id: int,
    sent_raw: str,
    subject: str = "Weekly digest",
    name: str = "Letter",
) -> tuple:
    return (campaign_id, name, sent_raw, subject, False, "classic", "sent")


def make_campaign_item(campaign_id: int | None, **changes: object) -> dict:
    fields = {
        "name": "Letter",
        "sentDate": "2022-05-01T09:00:00Z",
        "subject": "News",
        "testSent": True,
    }
    return {"id": campaign_id, **fields, "type": "classic", "status": "sent", **changes}


def _serialize_body(body: dict | str | None) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body


def page(
    response_id: int,
    account: int,
    offset: int,
    limit: int,
    body: dict | str | None,
    status: int | None = 200,
) -> tuple:
    return (
        response_id,
        account,
        offset,
        limit,
        FETCHED_AT,
        status,
        _serialize_body(body),
    )


def stats(
    response_id: int,
    contact_id: int,
    body: dict | str | None,
    status: int | None = 200,
    period: Period = DEFAULT_PERIODS[0],
    fetched_at: datetime = FETCHED_AT,
) -> tuple:
    return (response_id, contact_id, *period, fetched_at, status, _serialize_body(body))


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(data_dir)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=lambda row: repr(sort_key(row)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as tuples, preserving the row order returned by Spark."""
    return _to_tuples(df.toArrow())


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a small tolerance for floats."""
    actual_rows = _sort_rows(
        collect_rows(result) if isinstance(result, DataFrame) else result
    )
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.register(
                name,
                pq.read_table(path) if path.exists() else create_arrow_table(name, []),
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return _to_tuples(query(data_dir, sql))


def assert_matches_definition(df: DataFrame, name: str, data_dir: str | Path) -> int:
    """Assert that `df` matches the columns, types and rows of the SQL definition `name`; return the row count."""
    actual = df.toArrow()
    expected = query(data_dir, build_definition_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_parquet_as_text(directory: str | Path) -> str:
    """Read all Parquet part files under `directory` and return their contents as a single string."""
    return "".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(directory).rglob("part-*.parquet")
    )


def list_scratch_parquet_dirs(spark: SparkSession) -> set[Path]:
    """Return the directories in this application's scratch space that contain Parquet files."""
    return {
        file.parent
        for file in Path(
            create_workspace(spark, "unused").removeprefix("file:")
        ).parent.rglob("*.parquet")
    }
