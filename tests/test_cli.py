"""Tests for the command-line interface."""

import json
from datetime import date
from pathlib import Path

import pytest

from salesmart import cli
from salesmart.jobs import JOBS


def parse_args(*arguments):
    return vars(cli.build_parser().parse_args(arguments))


def test_help_lists_and_describes_every_job(capsys):
    help_text = cli.build_parser().format_help()
    for name, job in JOBS.items():
        assert f"  {name}\n" in help_text
        with pytest.raises(SystemExit):
            parse_args(name, "--help")
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"[`{name}`]" not in jobs_doc] == []
