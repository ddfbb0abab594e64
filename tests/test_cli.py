"""Tests for the command-line interface."""

import csv
import re
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import all_jobs

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_run_applies_as_of_date_and_writes_csv(tiny_export, tmp_path):
    output = tmp_path / "orders"
    main(
        [
            "run",
            "stg_orders",
            tiny_export,
            "--as-of",
            "2022-06-30",
            "--csv",
            str(output),
        ]
    )
    lines_per_file = [file.read_text().splitlines() for file in output.glob("*.csv")]
    max_order_date = max(
        row["order_date"] for lines in lines_per_file for row in csv.DictReader(lines)
    )
    assert "2022-01-01" < max_order_date <= "2022-06-30"


def test_rewriting_table_supersedes_previous_version(tiny_export, tmp_path, capsys):
    for _ in range(2):
        main(["run", "dim_products", tiny_export, "--target", str(tmp_path)])
    capsys.readouterr()
    main(["superseded", str(tmp_path / "marts" / "dim_products")])
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_sql_resolves_views_by_name(tiny_export, capsys):
    main(["sql", "SELECT max(retention_pct) FROM Cohort_Retention", tiny_export])
    assert "100.0" in capsys.readouterr().out


def test_config_overrides_are_validated_and_passed_to_job(tiny_export, capsys):
    main(["run", "regional_dc_case", tiny_export, "--set", "region=Europe"])
    assert "|Europe|" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "regional_dc_case", tiny_export, "--set", "strict_timing=maybe"])


def test_rejects_option_not_supported_by_job(tiny_export):
    with pytest.raises(SystemExit, match="takes no database"):
        main(["run", "stg_users", tiny_export, "--database", "shop"])


def test_rejects_trigger_interval_for_batch_job(tiny_export):
    with pytest.raises(SystemExit, match="streaming jobs only"):
        main(["run", "stg_users", tiny_export, "--every", "1 minute"])


def test_merge_requires_target(tiny_export):
    with pytest.raises(SystemExit, match="needs --target"):
        main(["run", "dim_customers_merge", tiny_export])


def test_job_guide_matches_job_docstrings():
    guide = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^### (\w+)\n\n(.+)$", guide, re.MULTILINE) == [
        (name, job.__doc__.splitlines()[0]) for name, job in all_jobs().items()
    ]
