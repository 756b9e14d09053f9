"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tests.shop import order, make_payout, values
from tillbook import cli
from tillbook.plans.registry import JOBS


@pytest.fixture
def tillbook(shop, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: shop.spark)
    return lambda job, *flags: cli.main(
        [job, "--data", str(shop.data), *map(str, flags)]
    )


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_period_defaults_to_previous_month(shop, tillbook):
    shop.store(payouts=[make_payout(1), make_payout(2, issued_date=date(2024, 12, 31))])
    result_path = shop.root / "result"
    tillbook(
        "payout_report",
        "--out",
        shop.out,
        "--run-at",
        "2025-01-02",
        "--save",
        result_path,
    )
    assert values(shop.spark.read.parquet(str(result_path)), "payout_id") == ["pay2"]


def test_job_that_writes_requires_output_dir(tillbook):
    with pytest.raises(SystemExit, match="2"):
        tillbook("stock_sync")
