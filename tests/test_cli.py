"""Test the command-line interface."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest

from mastwatch import cli
from mastwatch.plans.catalog import entry_points
from mastwatch.settings import AlertPolicy
from tests.support import NOW


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_arguments_are_converted_to_declared_types():
    settings = [
        "as_of=2025-06-03T22:30Z",
        "policy.cooldown=30m",
        "policy.lookback=1.5h",
    ]
    assert cli.parse_arguments(entry_points()["raise_alerts"], settings) == {
        "as_of": NOW,
        "policy": AlertPolicy(
            lookback=timedelta(minutes=90), cooldown=timedelta(minutes=30)
        ),
    }
    parsed = cli.parse_arguments(
        entry_points()["cell_history"], ["cell_ids=a,b", "length=3"]
    )
    assert parsed == {"cell_ids": ["a", "b"], "length": 3}


@pytest.mark.parametrize(
    "assignment", ["colour=red", "policy.cooldown=soon", "as_of.year=1"]
)
def test_invalid_arguments_are_rejected(assignment):
    with pytest.raises(SystemExit, match="cannot take"):
        cli.parse_arguments(entry_points()["raise_alerts"], [assignment])


def test_every_entry_point_is_listed_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(entry_points())
    assert all(line.endswith(".") for line in lines)


def test_result_is_exported_as_json(run, small_tables, tmp_path):
    options = ["--source", small_tables, "--set", "limit=3", "--json", str(tmp_path)]
    (part_file,) = Path(run("run", "recent_metrics", *options).strip()).glob("part-*")
    assert [
        json.loads(line)["place"] for line in part_file.read_text().splitlines()
    ] == [1, 2, 3]


def test_sql_command_reads_job_output(run, small_tables, tmp_path):
    options = ["--source", small_tables, "--warehouse", str(tmp_path)]
    run("run", "rollup_hourly_cells", *options)
    run("compact", "hourly_cells", *options)
    invariant = "(SELECT sum(sample_count) FROM hourly_cells) = (SELECT count(*) FROM cell_metrics)"
    assert "true" in run("sql", f"SELECT {invariant} AS holds", *options)
