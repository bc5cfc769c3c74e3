"""Reference SQL of the reports.

Beside the module that implements a report lies ``<report>.sql``: plain SQL over
views named after the ledger tables (``txn_log``, ``settlements``, ...) that
states what the report returns.  The test suite runs these statements on an
independent engine and compares results with the Spark reports.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["ledgermatch.operators", "ledgermatch.plans", "ledgermatch.sources", "ledgermatch.streaming"]


def statements() -> dict[str, str]:
    """Every reference statement, keyed by report name."""
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
