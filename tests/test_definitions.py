"""Compare each job that has a SQL definition with the result of running that SQL in DuckDB."""

import re

import pytest

from mailtide.catalog import jobs
from mailtide.definitions import has_definition
from mailtide.schemas import TABLE_SCHEMAS
from mailtide.sources.periods import DEFAULT_PERIODS
from tests.support import (
    assert_matches_definition,
    get_physical_plan,
    collect_rows,
    write_tables,
)

JOBS_WITH_DEFINITIONS = sorted(name for name in jobs() if has_definition(name))
CORE_JOBS = [
    "export_events",
    "export_campaigns",
    "monthly_opens",
    "active_months",
    "loyalty_by_segment",
    "reach_by_segment",
]


def mark_non_core_as_sweep(job_names):
    """Add the `sweep` marker to non-core jobs. Core jobs are tested in every run."""
    return [
        name if name in CORE_JOBS else pytest.param(name, marks=pytest.mark.sweep)
        for name in job_names
    ]


def check(spark, job_name, data_dir):
    result_df = jobs()[job_name](spark, str(data_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )
    return assert_matches_definition(result_df, job_name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_edge_case_data(spark, awkward_dir, name):
    assert check(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", mark_non_core_as_sweep(JOBS_WITH_DEFINITIONS))
def test_sample_data(spark, data_root, name):
    check(spark, name, data_root / "sf0.01")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", mark_non_core_as_sweep(JOBS_WITH_DEFINITIONS))
def test_edge_case_data_on_large_input_code_paths(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", mark_non_core_as_sweep(sorted(jobs())))
def test_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        **dict.fromkeys(TABLE_SCHEMAS, ()) | {"extract_periods": DEFAULT_PERIODS}
    )
    if has_definition(name):
        check(spark, name, data_dir)
    else:
        assert len(collect_rows(jobs()[name](spark, data_dir))) == (
            3 if name == "live_service_extract" else 0
        )
