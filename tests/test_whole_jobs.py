"""End-to-end tests from input files to reports, through the Python API and the CLI."""

import pytest

from orderloom import cli
from orderloom.reports.queries import yearly_sales_by_market
from orderloom.sources.tables import read_table
from tests.builders import make_feed_line

# The last line is corrupted on purpose.
JANUARY_LINES = [
    make_feed_line(row_id="2", sales="10"),
    make_feed_line(row_id="1", sales="99"),
    make_feed_line(order_id="O2", sales="5", market="EU"),
    make_feed_line(order_id="", market="ignored"),
    make_feed_line(sales="n/a", market="ignored"),
]


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
