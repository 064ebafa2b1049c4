"""Tests for listing, running and writing corpus reports from the CLI."""

import pytest

from staygauge.llm import queries
from staygauge.llm.__main__ import REPORTS, main
from tests.support import assert_tables_equal, read


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_report_write_is_complete_and_idempotent(spark, small_dir, folder):
    for _ in range(2):
        main(["secret_findings", "--data", small_dir, "--output", folder])
    assert_tables_equal(read(spark, folder), queries.secret_findings(spark, small_dir))
