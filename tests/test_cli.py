import pytest

from mailtide.catalog import jobs
from mailtide.cli import main
from mailtide.sources.dataset import Dataset
from tests import awkward_data
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    campaign,
    event,
    write_tables,
)


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_full_job_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    main(["run", "top_links", "--data", awkward_dir, "--out", output_dir])
    assert_matches_definition(spark.read.parquet(output_dir), "top_links", awkward_dir)


def test_refresh_then_report_writes_all_reports(spark, awkward_dir, tmp_path, capsys):
    tables_dir = str(tmp_path / "tables")
    reports_dir = tmp_path / "reports"
    assert main(["refresh", "--logs", awkward_dir, "--tables", tables_dir]) == 0
    main(["report", "--tables", tables_dir, "--out", str(reports_dir)])
    report_names = {path.name for path in reports_dir.iterdir()}
    assert report_names == {
        "monthly_opens",
        "active_months",
        "loyalty_by_segment",
        "reach_by_segment",
    }
    assert "ACTU" in capsys.readouterr().out


def test_strict_refresh_of_incomplete_extract_fails_without_publishing(
    spark, awkward_dir, tmp_path
):
    assert (
        main(["refresh", "--strict", "--logs", awkward_dir, "--tables", str(tmp_path)])
        == 1
    )
    assert not Dataset(spark, tmp_path).has("mail_events")


def test_purge_reports_plain_parquet_path_for_deletion(
    spark, awkward_dir, tmp_path, capsys
):
    tables_dir = write_tables(
        tmp_path, mail_events=awkward_data.tables()["mail_events"]
    )
    assert main(["purge", "--logs", awkward_dir, "--tables", tables_dir]) == 1
    assert_matches_definition(
        Dataset(spark, tables_dir).events, "purge_deleted_contacts", awkward_dir
    )
    assert f"{tables_dir}/mail_events.parquet" in capsys.readouterr().out


def test_report_applies_span_bounds_and_tag_options(spark, tmp_path):
    campaign_rows = [
        campaign(1, "2024-01-10", "{{ town }}"),
        campaign(2, "2024-02-29T09:00Z", "{{ TOWN }}"),
    ]
    event_rows = [
        event(event_type, 7, n)
        for event_type in ("delivered", "opened")
        for n in (1, 2)
    ] + [event("opened", 8, 1)]
    tables_dir = write_tables(tmp_path, mail_events=event_rows, campaigns=campaign_rows)
    output_dir = str(tmp_path / "out")
    span_args = ["--span", "2024-01-01", "2024-02-29", "--bounds", "calendar"]
    main(
        [
            "report",
            "--tables",
            tables_dir,
            "--out",
            output_dir,
            *span_args,
            "--tag",
            "town",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/loyalty_by_segment/*"), [("VILLE", 2, 1, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/reach_by_segment/*"), [(1, "VILLE")]
    )
    assert spark.read.parquet(f"{output_dir}/monthly_opens/*").count() == 3


@pytest.mark.parametrize(
    ("job", "column"),
    [("loyal_audience_export", "opens"), ("export_legacy_events", "contactId")],
)
def test_csv_exports_are_written_to_output_dir(
    spark, awkward_dir, tmp_path, job, column
):
    main(["run", job, "--data", awkward_dir, "--out", str(tmp_path / "out")])
    assert spark.read.csv(str(tmp_path / "out"), header=True).select(column).count() > 0


def test_extract_rejects_multiple_accounts_with_single_api_key(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "extract",
                "--url",
                "https://mail-service.example",
                "--logs",
                str(tmp_path),
                "--accounts",
                "1",
                "2",
            ]
        )
    assert "{account_id}" in capsys.readouterr().err
