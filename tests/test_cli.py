"""The command line lists every report of the ``queries`` module."""

from __future__ import annotations

from ledgermatch.__main__ import report_names


def test_lists_reports():
    names = report_names()
    assert "reconciliation_summary" in names and "stream_suspected_duplicates" in names
    assert len(names) >= 97
