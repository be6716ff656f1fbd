import pytest

from strata.__main__ import main
from strata.sources import parquet_scan


def test_cli_writes_a_job_result(spark, small_tables, scratch):
    out = f"{scratch}/bands"
    main(["tables.lineitem_quantity_bands", "--tables", small_tables, "--out", out])
    rows = {r.band: r["count"] for r in parquet_scan(spark, out).collect()}
    assert rows == {"small": 3464, "large": 2536}


def test_cli_shows_a_job_result(spark, small_tables, capsys):
    main(["tables.events_type_counts", "--tables", small_tables, "--show", "3"])
    assert "event_type" in capsys.readouterr().out


def test_cli_needs_a_module(small_tables):
    with pytest.raises(SystemExit):
        main(["lineitem_quantity_bands", "--tables", small_tables])


def test_cli_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "people.people_age_report" in listed and "numbers.numbers_layer_refresh" in listed
    assert "numbers.read_targets" not in listed and "people_text.load_people_lines" not in listed


def test_readme_lists_every_job():
    from pathlib import Path

    from strata.__main__ import list_jobs

    readme = (Path(__file__).resolve().parents[1] / "README.md").read_text()
    assert [job for job in list_jobs() if f"`{job}`" not in readme] == []
