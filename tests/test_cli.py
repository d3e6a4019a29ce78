"""Tests for running jobs from the command line."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import to_multiset
from vaultwright.cli import build_parser, jobs, main
from vaultwright.history.jobs import customers_as_of


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments, option, value",
    [
        (["top_products", "--count", "3"], "count", 3),
        (["feed_vault_merge", "--no-verify"], "verify", False),
        (["dq_vault_audit", "--strict"], "strict", True),
        (
            ["extract_vault_load", "--load-date", "2024-05-06"],
            "load_date",
            datetime(2024, 5, 6),
        ),
        (
            ["dq_stage_domains", "--domains", '{"state": ["Ohio"]}'],
            "domains",
            {"state": ["Ohio"]},
        ),
    ],
)
def test_options_are_parsed_to_parameter_types(arguments, option, value):
    assert getattr(build_parser().parse_args([*arguments, "data"]), option) == value


def test_writes_result_to_output_path(spark, messy_folder, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "customers_as_of",
            messy_folder,
            "--moment",
            "2023-08-01",
            "--output",
            output_path,
        ]
    )
    expected = customers_as_of(spark, messy_folder, datetime(2023, 8, 1))
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(expected)


def test_previews_result_without_output_path(spark, messy_folder, capsys):
    main(["extract_hash_keys", messy_folder, "--show", "5"])
    assert "only showing top 5 rows" in capsys.readouterr().out
