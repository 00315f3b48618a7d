"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from duecall import cli
from tests.support import at, to_multiset, write_table


def test_options_are_passed_to_job(spark, small_source, tmp_path):
    calls = [("1", 7, at("2030-01-09"), None), ("2", 7, at("2030-01-07"), None)]
    write_table(tmp_path / "calls.parquet", "interactions", calls)
    (tmp_path / "rules.json").write_text('{"reached_results": [7], "pause_days": 2}')
    cli.main(
        ["suppression_list", "--source", small_source, "--as-of", "2030-01-10"]
        + ["--table", f"interactions={tmp_path}/calls.parquet"]
        + ["--rules", f"{tmp_path}/rules.json", "--save", f"{tmp_path}/result"]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert to_multiset(result_df) == to_multiset(
        [("1", at("2030-01-09"), at("2030-01-11"))]
    )


def test_rejects_unknown_table():
    with pytest.raises(SystemExit, match="ledgr"):
        cli.main(["debtor_aging", "--table", "ledgr=somewhere"])


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
