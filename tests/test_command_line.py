"""Tests for the command-line interface: job listing and result output."""

import pytest

from millwatch.__main__ import build_arg_parser, main
from millwatch.catalog import jobs
from millwatch.sources.store import Table


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_arg_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in jobs().items())


def test_prints_result_by_default_with_requested_decimals(spark, odd_dir, capsys):
    main(["feature_importance", odd_dir, "--decimals", "3"])
    assert " 0.091|" in capsys.readouterr().out
